"""Jobs over the silver article table: re-enrichment, gold sections and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.lexicons import TOPICS
from newslake.functions.text import clean_text, joined_text
from newslake.operators import enrich, gold, network, search, silver, trends
from newslake.session import new_work_dir
from newslake.sources.tables import read_table

KEY_COLS = ("article_id", "silver_processed_at")


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_articles")


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("__text", joined_text("title", "subtitle", "content"))


def clean_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Title, subtitle and author with entities unescaped, white space collapsed, nulls as ''."""
    s = _silver(spark, root)
    return s.select("article_id", *[clean_text(c).alias(c) for c in ("title", "subtitle", "author")])


def article_tags(spark: SparkSession, root: str) -> DataFrame:
    """Eight most frequent non-stopword words of 4+ letters per article row."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_tags(s, "__text").select(*KEY_COLS, "tags")


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    """One row per article row and kept keyword: the 15 most frequent 3+ letter words, ranked."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    ranked = enrich.with_keyword_terms(s, "__text", "__terms")
    return ranked.select(*KEY_COLS, F.posexplode("__terms").alias("pos", "t")).select(
        *KEY_COLS,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.word").alias("keyword"),
        F.col("t.count").cast("int").alias("count"),
    )


def country_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Default country names each article mentions as whole words, any case."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_countries(s, "__text", "countries").select(*KEY_COLS, "countries")


def currency_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Currency terms each article mentions as whole words, upper-cased."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_currencies(s, "__text", "currencies").select(*KEY_COLS, "currencies")


def company_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Company names: 1-4 capitalised words followed by a suffix or brand word."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_companies(s, "__text", "companies").select(*KEY_COLS, "companies")


def people_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Likely person names: 2-3 capitalised words that are neither companies nor countries."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_people(s, "__text", "people").select(*KEY_COLS, "people")


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment hits, score and label per article row."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_sentiment(s, "__text").select(
        *KEY_COLS, "positive_hits", "negative_hits", "sentiment_score", "sentiment"
    )


def topic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-substring topic and its score per article row."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_topic(s, "__text").select(*KEY_COLS, "topic", "topic_score")


def importance_scores(spark: SparkSession, root: str) -> DataFrame:
    """Importance from word count and sentiment-word hits per article row."""
    s = _with_text(_silver(spark, root).select(*KEY_COLS, "title", "subtitle", "content"))
    return enrich.with_importance(s, "__text").select(*KEY_COLS, "tokens", "importance_score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields, validity, content length and quality score per article row."""
    s = _silver(spark, root).select(
        *KEY_COLS, "title", "publication_timestamp", "url", "content", "missing_fields"
    )
    had_error = F.coalesce(F.array_contains(F.col("missing_fields"), "fetch_error"), F.lit(False))
    s = s.withColumn("__err", had_error).drop("missing_fields")
    return enrich.with_quality(s, "content", F.col("__err")).select(
        *KEY_COLS, "missing_fields", "is_valid", "content_length", "quality_score"
    )


def governance_fields(spark: SparkSession, root: str) -> DataFrame:
    """Lineage ID, nominal raw path and retention labels per article row."""
    s = _silver(spark, root).select(*KEY_COLS, "source", "scraping_timestamp", "is_valid")
    return enrich.with_governance(s).select(
        *KEY_COLS, "lineage_id", "raw_storage_path", "silver_processed", "gold_aggregated", "retention_policy"
    )


def keep_first_per_article(spark: SparkSession, root: str) -> DataFrame:
    """One silver row per article ID: the earliest processed copy."""
    return _dedup(spark, root, "article_id", "source", "url", "title", "bronze_object", "silver_processed_at")


def _dedup(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return silver.keep_first_per_article(_silver(spark, root), *columns)


def gold_totals(spark: SparkSession, root: str) -> DataFrame:
    """Article count and mean quality over deduplicated silver."""
    return gold.totals(_dedup(spark, root, "quality_score"))


def top_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 counts by source, topic, sentiment, language and source country."""
    return gold.top_counts(_dedup(spark, root, *[m for m, _ in gold.COUNT_METRICS]), 10)


def top_elements(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 counts of tags, companies, currencies and mentioned countries."""
    return gold.top_elements(_dedup(spark, root, *[m for m, _ in gold.ELEMENT_METRICS]), 10)


def source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment and article count per source."""
    return gold.source_sentiment(_dedup(spark, root, "source", "sentiment_score"))


def latest_articles(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest articles."""
    return gold.latest_articles(_dedup(spark, root, *gold.LATEST_COLUMNS, "scraping_timestamp"), 10)


def daily_source_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per source and publication day (else scrape day): volume, valid count, mean sentiment and quality."""
    d = _dedup(spark, root, "source", "publication_timestamp", "scraping_timestamp", "is_valid", "sentiment_score", "quality_score")
    day = F.to_date(F.coalesce(F.col("publication_timestamp"), F.col("scraping_timestamp")))
    return (
        d.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            F.count_if(F.col("is_valid")).alias("valid_count"),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
            F.avg("quality_score").alias("avg_quality_score"),
        )
    )


def article_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Article IDs shared by different URLs, where first-wins deduplication loses articles."""
    s = _silver(spark, root).where(
        F.col("article_id").isNotNull() & (F.col("article_id") != "") & F.col("url").isNotNull()
    )
    per_url = s.groupBy("article_id", "url").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_url.groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("url_count"),
            F.sum("n").alias("row_count"),
            F.sort_array(F.collect_list("url")).alias("urls"),
        )
        .where(F.col("url_count") >= 2)
    )


def daily_trends(spark: SparkSession, root: str, k: int = 10, days: int = 7) -> DataFrame:
    """Per day, the tags, companies, currencies and countries whose coverage rises most over the week before."""
    columns = [m for m, _ in gold.ELEMENT_METRICS]
    return trends.daily_trends(_dedup(spark, root, *columns, "publication_timestamp", "scraping_timestamp", "sentiment"), k, days)


def ranked_article_search(spark: SparkSession, root: str, searches: dict[str, list[str]] | None = None, k: int = 10) -> DataFrame:
    """The most relevant articles for saved searches (by default the keywords of each topic), from a new word index."""
    folder = new_work_dir(spark, "word-index")
    search.write_index(_with_text(_dedup(spark, root, "article_id", "title", "subtitle", "content")), "__text", folder)
    return search.search_index(spark, folder, searches or dict(TOPICS), k)


def late_arrivals(spark: SparkSession, root: str, threshold_hours: int = 24) -> DataFrame:
    """Per source: articles, late scrapes (lag over the threshold) and lag mean and maximum."""
    d = _dedup(spark, root, "source", "publication_timestamp", "scraping_timestamp").where(F.col("publication_timestamp").isNotNull() & F.col("scraping_timestamp").isNotNull())
    lag_micros = F.unix_micros("scraping_timestamp") - F.unix_micros("publication_timestamp")
    d = d.withColumn("__lag", lag_micros.cast("double") / F.lit(1e6))
    return d.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("__lag") > threshold_hours * 3600).alias("late"),
        F.avg("__lag").alias("mean_lag_seconds"),
        F.max("__lag").cast("long").alias("max_lag_seconds"),
    )


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per source and scrape day, never above the row count."""
    s = _silver(spark, root).withColumn("day", F.to_date("scraping_timestamp"))
    agg = s.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("url", 0.01).alias("__approx"),
    )
    return agg.select("source", "day", "exact_rows", F.least(F.col("__approx"), F.col("exact_rows")).alias("approx_urls"))


def approx_top_tags(spark: SparkSession, root: str, report_share: float = 0.0075) -> DataFrame:
    """Heavy tags (at least ``report_share`` of all tag occurrences) with their counts and shares.

    Counts come from a map-side-combined group-by, so estimates are exact; the
    report threshold sits between the must-report (1%) and must-not (0.5%) shares.
    """
    tags = _silver(spark, root).select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("est_count"))
    total = tags.agg(F.count(F.lit(1)).alias("n")).withColumn("__k", F.lit(1))
    return (
        counts.withColumn("__k", F.lit(1))
        .join(F.broadcast(total), "__k")
        .where(F.col("est_count") >= F.col("n") * report_share)
        .select("tag", "est_count", (F.col("est_count") / F.col("n")).alias("share"))
    )


def approx_quality_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quality per source over deduplicated silver."""
    d = _dedup(spark, root, "source", "quality_score").where(F.col("quality_score").isNotNull())
    q = F.percentile_approx("quality_score", [0.5, 0.9], accuracy)
    return d.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "source", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def near_duplicate_clusters(spark: SparkSession, root: str, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Clusters of deduplicated articles whose contents are near copies (shingle Jaccard >= threshold)."""
    from newslake.operators import similarity
    from newslake.session import checkpoint_root

    checkpoint_root(spark)
    return similarity.near_duplicate_clusters(_dedup(spark, root, "article_id", "content"), size, threshold)


# Reference SQL (DuckDB, tables as views under their names) for what some jobs compute.
# Means are rounded on their shortest decimal text, half away from zero, as Spark's round does.
FIRST_COPY_PER_ARTICLE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id
           ORDER BY silver_processed_at ASC NULLS LAST, bronze_object, url, title) AS rn
  FROM silver_articles WHERE article_id IS NOT NULL AND article_id <> ''
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

GOLD_TOTALS_SQL = f"""
WITH dedup AS ({FIRST_COPY_PER_ARTICLE_SQL})
SELECT count(*) AS record_count,
       coalesce(CAST(round(CAST(CAST(avg(quality_score) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE), 0.0) AS average_quality_score
FROM dedup
"""

SOURCE_SENTIMENT_SQL = f"""
WITH dedup AS ({FIRST_COPY_PER_ARTICLE_SQL})
SELECT source, CAST(round(CAST(CAST(avg(sentiment_score) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS average_sentiment_score,
       count(*) AS article_count
FROM dedup GROUP BY source
"""

DAILY_SOURCE_ACTIVITY_SQL = f"""
WITH dedup AS ({FIRST_COPY_PER_ARTICLE_SQL}),
dated AS (
  SELECT *, CAST(coalesce(publication_timestamp, scraping_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM dedup
)
SELECT source, day, count(*) AS article_count, count(*) FILTER (WHERE is_valid) AS valid_count,
       avg(sentiment_score) AS avg_sentiment_score, avg(quality_score) AS avg_quality_score
FROM dated WHERE day IS NOT NULL GROUP BY source, day
"""

ARTICLE_ID_COLLISIONS_SQL = """
SELECT article_id, count(DISTINCT url) AS url_count, count(*) AS row_count,
       list_sort(list(DISTINCT url)) AS urls
FROM silver_articles
WHERE article_id IS NOT NULL AND article_id <> '' AND url IS NOT NULL
GROUP BY article_id HAVING count(DISTINCT url) >= 2
"""

KEEP_FIRST_PER_ARTICLE_SQL = f"""
SELECT article_id, source, url, title, bronze_object, silver_processed_at FROM ({FIRST_COPY_PER_ARTICLE_SQL})
"""


def article_topic_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Each deduplicated article's learned topic cluster beside its keyword topic."""
    from newslake.operators import clustering

    d = _with_text(_dedup(spark, root, "article_id", "title", "subtitle", "content", "topic"))
    clustered = clustering.topic_clusters(d, "__text", k)
    return clustered.select("article_id", "cluster", F.col("topic").alias("keyword_topic"))


def rank_entity_network(spark: SparkSession, root: str) -> DataFrame:
    """Companies, people, countries and currencies ranked by whom articles name them together with."""
    return network.entity_ranks(_dedup(spark, root, *network.ENTITY_COLUMNS))
