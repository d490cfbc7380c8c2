"""What the news turns to: per day, the values whose coverage rises most over the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.gold import ELEMENT_METRICS


def daily_trends(articles: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """(day, metric, rank, value, articles, previous_articles, rise, positive, negative).

    ``articles`` counts the day's articles whose list of that metric holds the value; repeats within a
    list count once. ``rise`` is that count less the mean of the ``days`` calendar days before, in which
    absent days are 0. Each day and metric has its ``k`` greatest rises above 0, ties by value.
    Articles are dated by publication, else by scraping; undated ones are left out, as are null and
    blank values.
    """
    day = F.to_date(F.coalesce("publication_timestamp", "scraping_timestamp"))
    lists = F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.array_distinct(metric).alias("values")) for metric, _ in ELEMENT_METRICS
    ])
    values = articles.select(day.alias("day"), "sentiment", F.inline(lists)).where("day is not null")
    named = values.select("day", "sentiment", "metric", F.explode("values").alias("value")).where(F.trim("value") != "")
    daily = named.groupBy("metric", "value", "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )
    # The frame spans dates, not rows, so days without the value need no rows.
    before = Window.partitionBy("metric", "value").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    compared = daily.withColumn("previous_articles", F.coalesce(F.sum("articles").over(before), F.lit(0)))
    # Whole numbers, so that ties are exact.
    compared = compared.withColumn("gain", F.col("articles") * days - F.col("previous_articles")).where("gain > 0")
    order = Window.partitionBy("day", "metric").orderBy(F.desc("gain"), "value")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "day", "metric", "rank", "value", "articles", "previous_articles",
        (F.col("articles") - F.col("previous_articles") / days).alias("rise"), "positive", "negative",
    )
