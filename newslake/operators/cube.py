"""All articles counted by every mix of day, source, country, language, topic and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("day", "source", "source_country", "language", "topic", "sentiment")


def article_cube(articles: DataFrame) -> DataFrame:
    """(grouped_by, *DIMENSIONS, article_count, average_sentiment_score, average_quality_score).

    One row per combination of values for each of the 64 subsets of the dimensions, which ``grouped_by``
    names ('' for the total); the others are null. The day is that of publication, else of scraping; it is
    null where both are unknown, and a null text counts as 'unknown'. Means are of non-null values, to 10
    places. An empty table gives no rows.
    """
    day = F.to_date(F.coalesce("publication_timestamp", "scraping_timestamp")).alias("day")
    texts = [F.coalesce(c, F.lit("unknown")).alias(c) for c in DIMENSIONS[1:]]
    scores = ("sentiment_score", "quality_score")
    # The finest groups are summed first, so that few rows are repeated for the subsets.
    finest = articles.select(day, *texts, *scores).groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("articles"), *[f(c).alias(f"{f.__name__}_{c}") for c in scores for f in (F.sum, F.count)]
    )

    def mean(score: str):
        total, scored = F.sum(f"sum_{score}"), F.sum(f"count_{score}")
        # Adding 0 turns a rounded negative zero into zero.
        return (F.round(F.when(scored > 0, total / scored), 10) + F.lit(0.0)).alias(f"average_{score}")

    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]).alias("grouped_by")
    cube = finest.cube(*DIMENSIONS).agg(named, F.sum("articles").alias("article_count"), *map(mean, scores))
    return cube.select("grouped_by", *DIMENSIONS, "article_count", *[f"average_{c}" for c in scores])
