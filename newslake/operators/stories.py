"""Breaking stories: subjects that several sources take up after a silence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions import jsonv
from newslake.operators.network import TEXT

SUBJECT_LISTS = ("companies_mentioned", "people_mentioned", "countries_mentioned")


def event_subjects(v: Column) -> Column:
    """An event's companies, people and countries as an array of (kind, value); only strings with text count."""

    def subjects(kind: str) -> Column:
        listed = jsonv.at(v, f"$.entities.{kind}")
        items = F.when(jsonv.kind(listed).startswith("ARRAY"), F.try_variant_get(listed, "$", "array<variant>"))
        texts = F.transform(items, lambda x: F.when(jsonv.kind(x) == "STRING", F.try_variant_get(x, "$", "string")))
        named = F.filter(texts, lambda t: t.rlike(TEXT))
        return F.coalesce(F.transform(named, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("value"))), F.array())

    return F.concat(*map(subjects, SUBJECT_LISTS))


def breaking_stories(mentions: DataFrame, silence_hours: int = 12, min_sources: int = 3) -> DataFrame:
    """The waves of coverage in which at least ``min_sources`` sources name a subject.

    ``mentions`` holds (kind, value, article_id, source, named_at), one row for each subject and article.
    A wave ends where nobody names the subject for more than ``silence_hours``. Columns: kind, value,
    started_at, alerted_at (when the last source needed joined in), ended_at, article_count, source_count.
    """
    silence = silence_hours * 3_600_000_000
    micros = F.unix_micros("named_at")
    # Mentions within one stretch as long as the silence belong to one wave, so a subject needs a row per stretch only.
    stretch = F.floor((micros - F.pmod(micros, F.lit(silence))) / silence).alias("stretch")
    cells = mentions.groupBy("kind", "value", stretch, "source").agg(
        F.min("named_at").alias("first"), F.max("named_at").alias("last"), F.count(F.lit(1)).alias("articles")
    )
    spans = cells.groupBy("kind", "value", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("kind", "value").orderBy("stretch")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = spans.withColumn("opened", F.when(gap.isNull() | (gap > silence), F.col("first")))
    waves = opened.select("kind", "value", "stretch", F.max("opened").over(in_order).alias("started_at"))
    wave = ("kind", "value", "started_at")
    by_source = cells.join(waves, ["kind", "value", "stretch"]).groupBy(*wave, "source").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("articles").alias("articles")
    )
    joined = by_source.withColumn("nth", F.row_number().over(Window.partitionBy(*wave).orderBy("first", "source")))
    return joined.groupBy(*wave).agg(
        F.max(F.when(F.col("nth") == min_sources, F.col("first"))).alias("alerted_at"),
        F.max("last").alias("ended_at"),
        F.sum("articles").alias("article_count"),
        F.count(F.lit(1)).alias("source_count"),
    ).where(F.col("source_count") >= min_sources)
