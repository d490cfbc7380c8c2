"""Gold: totals, top-k counts, per-source sentiment, latest articles, and the snapshot.

All sections come from one scan of deduplicated silver: the metric columns
are unpivoted to (metric, value) rows, aggregated once with map-side
combining, and ranked per metric with a row-number limit that Spark applies
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.timestamps import iso_z

# Scalar metric columns counted per value, with the snapshot section they fill.
COUNT_METRICS = (
    ("source", "articles_by_source"),
    ("topic", "articles_by_topic"),
    ("sentiment", "articles_by_sentiment"),
    ("language", "articles_by_language"),
    ("source_country", "articles_by_source_country"),
)

# List columns whose elements are counted, with their snapshot section.
ELEMENT_METRICS = (
    ("tags", "top_tags"),
    ("companies_mentioned", "top_companies"),
    ("currencies_mentioned", "top_currencies"),
    ("countries_mentioned", "top_countries_mentioned"),
)

SECTIONS = tuple(s for _, s in COUNT_METRICS) + tuple(s for _, s in ELEMENT_METRICS)

LATEST_COLUMNS = ("article_id", "source", "title", "url", "publication_timestamp", "sentiment", "topic", "quality_score")

#: The silver columns that a snapshot is made of.
SNAPSHOT_COLUMNS = tuple(dict.fromkeys((
    *LATEST_COLUMNS, *[m for m, _ in COUNT_METRICS + ELEMENT_METRICS],
    "sentiment_score", "scraping_timestamp", "silver_processed_at",
)))

GOLD_SCHEMA = (
    "generated_at string, engine string, record_count bigint, average_quality_score double, "
    + ", ".join(f"{s} array<struct<value:string,count:bigint>>" for s in SECTIONS)
    + ", average_sentiment_by_source array<struct<source:string,average_sentiment_score:double,article_count:bigint>>"
    + ", latest_articles array<struct<article_id:string,source:string,title:string,url:string,"
    "publication_timestamp:string,sentiment:string,topic:string,quality_score:double>>"
)


def totals(silver: DataFrame) -> DataFrame:
    """One row: record_count and the mean quality score to 4 places (0.0 when none)."""
    return silver.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.coalesce(F.round(F.avg("quality_score"), 4), F.lit(0.0)).alias("average_quality_score"),
    )


def _rank_top(counts: DataFrame, k: int | None) -> DataFrame:
    w = Window.partitionBy("metric").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("metric", "rank", "value", "count")


def top_counts(silver: DataFrame, k: int | None = 10, metrics=tuple(m for m, _ in COUNT_METRICS)) -> DataFrame:
    """(metric, rank, value, count): rows per value of each metric column, null as 'unknown'."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit("unknown")).alias("value")) for m in metrics])
    exploded = silver.select(F.inline(pairs))
    counts = exploded.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("count"))
    return _rank_top(counts, k)


def top_elements(silver: DataFrame, k: int | None = 10, metrics=tuple(m for m, _ in ELEMENT_METRICS)) -> DataFrame:
    """(metric, rank, value, count) over list elements; null and blank elements dropped, values untrimmed."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.array().cast("array<string>")).alias("values")) for m in metrics])
    exploded = silver.select(F.inline(pairs)).select("metric", F.explode("values").alias("value"))
    kept = exploded.where(F.col("value").isNotNull() & (F.trim(F.col("value")) != ""))
    counts = kept.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("count"))
    return _rank_top(counts, k)


def source_sentiment(silver: DataFrame) -> DataFrame:
    """Per source (null its own group): mean sentiment to 4 places and article count, by source."""
    return (
        silver.groupBy("source")
        .agg(
            F.round(F.avg("sentiment_score"), 4).alias("average_sentiment_score"),
            F.count(F.lit(1)).alias("article_count"),
        )
        .orderBy(F.col("source").asc_nulls_first())
    )


def latest_articles(silver: DataFrame, k: int | None = 10) -> DataFrame:
    """The k newest articles (None: all) by publication time, else scrape time, then article_id; ranked from 1."""
    newest = F.coalesce(F.col("publication_timestamp"), F.col("scraping_timestamp"))
    top = silver.select(
        newest.alias("__t"),
        *[c for c in LATEST_COLUMNS if c != "publication_timestamp"],
        iso_z(F.col("publication_timestamp")).alias("publication_timestamp"),
    ).orderBy(F.col("__t").desc_nulls_last(), F.col("article_id").asc())
    top = top if k is None else top.limit(k)
    w = Window.orderBy(F.col("__t").desc_nulls_last(), F.col("article_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *LATEST_COLUMNS)


def gold_snapshot(silver: DataFrame, generated_at: str, k: int | None = 10) -> DataFrame:
    """The one-row gold snapshot of deduplicated silver.

    Sections are built as small keyed frames, unioned and folded by a single
    global aggregation; no article row reaches the driver. Empty input gives
    record_count 0, score 0.0 and empty lists.
    """
    counted = top_counts(silver, k).unionByName(top_elements(silver, k))
    section_of = F.create_map(*[x for m, s in COUNT_METRICS + ELEMENT_METRICS for x in (F.lit(m), F.lit(s))])
    counted = counted.select(
        F.try_element_at(section_of, F.col("metric")).alias("section"),
        F.col("rank").alias("pos"),
        F.struct(F.col("value"), F.col("count")).alias("vc"),
    )
    sent = source_sentiment(silver).select(
        F.struct("source", "average_sentiment_score", "article_count").alias("ss"),
    )
    latest = latest_articles(silver, k).select(
        F.col("rank").alias("pos"), F.struct(*LATEST_COLUMNS).alias("la"),
    )

    def section(name):
        items = F.collect_list(F.when(F.col("section") == name, F.struct(F.col("pos"), F.col("vc"))))
        return F.transform(F.array_sort(items), lambda x: x["vc"]).alias(name)

    vc_type = "struct<value:string,count:bigint>"
    ss_type = "struct<source:string,average_sentiment_score:double,article_count:bigint>"
    la_type = latest.schema["la"].dataType.simpleString()
    la_null = F.lit(None).cast(la_type).alias("la")
    vc_null = F.lit(None).cast(vc_type).alias("vc")
    ss_null = F.lit(None).cast(ss_type).alias("ss")
    pos_null = F.lit(None).cast("int").alias("pos")
    q_null = F.lit(None).cast("double").alias("q")
    rows = (
        counted.select("section", "pos", "vc", ss_null, la_null, q_null)
        .unionByName(sent.select(F.lit("sentiment").alias("section"), pos_null, vc_null, "ss", la_null, q_null))
        .unionByName(latest.select(F.lit("latest").alias("section"), "pos", vc_null, ss_null, "la", q_null))
        .unionByName(silver.select(F.lit("article").alias("section"), pos_null, vc_null, ss_null, la_null, F.col("quality_score").cast("double").alias("q")))
    )
    is_article = F.col("section") == "article"
    return rows.agg(
        F.lit(generated_at).alias("generated_at"),
        F.lit("spark").alias("engine"),
        F.count_if(is_article).alias("record_count"),
        F.coalesce(F.round(F.avg(F.when(is_article, F.col("q"))), 4), F.lit(0.0)).alias("average_quality_score"),
        *[section(s) for s in SECTIONS],
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("section") == "sentiment", F.struct(F.col("ss.source").isNotNull().alias("nn"), F.col("ss.source").alias("s"), F.col("ss"))))),
            lambda x: x["ss"],
        ).alias("average_sentiment_by_source"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("section") == "latest", F.struct(F.col("pos"), F.col("la"))))),
            lambda x: x["la"],
        ).alias("latest_articles"),
    )
