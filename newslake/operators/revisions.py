"""Every version of each article with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("title", "subtitle", "content")


def revision_history(silver: DataFrame) -> DataFrame:
    """(article_id, url, version, title, subtitle, content, valid_from, valid_to, changed_columns).

    An article is a pair of article_id and url. Its rows are taken in the order of processing; one whose
    title, subtitle or content differs from the row before opens a version, which holds until the next.
    ``changed_columns`` names what differs, and is empty for the first version. Rows without an
    article_id are left out, and repeated rows change nothing.
    """
    rows = silver.where("article_id <> ''").select("article_id", "url", *STATE, "silver_processed_at", "bronze_object").distinct()
    article = Window.partitionBy("article_id", "url")
    order = article.orderBy("silver_processed_at", "bronze_object", *STATE)
    before = F.lag(F.struct(*STATE)).over(order)
    compared = rows.withColumn("before", before).withColumn("first", F.row_number().over(order) == 1)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(STATE)]))
    none = F.array().cast("array<string>")
    opened = compared.withColumn("changed_columns", F.when(F.col("first"), none).otherwise(changed)).where("first or size(changed_columns) > 0")
    return opened.select(
        "article_id", "url", F.row_number().over(order).alias("version"), *STATE, F.col("silver_processed_at").alias("valid_from"),
        F.lead("silver_processed_at").over(order).alias("valid_to"), "changed_columns",
    )
