"""Silver articles: validity filter, key check, first-copy-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 35 columns of a silver article, in layer order.
SILVER_COLUMNS = (
    "article_id", "source", "source_country", "source_type", "scraping_timestamp", "ingestion_mode",
    "pipeline_version", "title", "subtitle", "author", "publication_timestamp", "category", "tags",
    "language", "url", "content", "summary", "reading_time_minutes", "countries_mentioned",
    "companies_mentioned", "currencies_mentioned", "people_mentioned", "sentiment", "sentiment_score",
    "topic", "keyword_frequency", "importance_score", "is_valid", "missing_fields", "content_length",
    "quality_score", "raw_storage_path", "lineage_id", "bronze_object", "silver_processed_at",
)

SILVER_SCHEMA = (
    "article_id string, source string, source_country string, source_type string, "
    "scraping_timestamp timestamp, ingestion_mode string, pipeline_version string, title string, "
    "subtitle string, author string, publication_timestamp timestamp, category string, "
    "tags array<string>, language string, url string, content string, summary string, "
    "reading_time_minutes int, countries_mentioned array<string>, companies_mentioned array<string>, "
    "currencies_mentioned array<string>, people_mentioned array<string>, sentiment string, "
    "sentiment_score double, topic string, keyword_frequency map<string,int>, importance_score double, "
    "is_valid boolean, missing_fields array<string>, content_length int, quality_score double, "
    "raw_storage_path string, lineage_id string, bronze_object string, silver_processed_at timestamp"
)


def keep_first(df: DataFrame, key: str, order_by: list, columns: tuple = ()) -> DataFrame:
    """One row per non-empty ``key``: the row smallest in ``order_by`` (a list of columns).

    Only ``columns`` (all if none are named) and those it is ordered by are read and shuffled.

    Runs as a grouped ``min_by`` so a hot key is combined map-side before the
    shuffle instead of landing whole in one task.
    """
    cols = columns or df.columns
    ordering = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)])
    kept = (
        df.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__row"))
    )
    return kept.select(*[F.col("__row")[c].alias(c) for c in cols])


def keep_first_per_article(silver: DataFrame, *columns: str) -> DataFrame:
    """One row per article_id: earliest silver_processed_at (nulls last), then bronze_object, url, title."""
    order = [
        F.col("silver_processed_at").isNull(),
        F.col("silver_processed_at"),
        F.col("bronze_object"),
        F.col("url"),
        F.col("title"),
    ]
    return keep_first(silver, "article_id", order, columns)
