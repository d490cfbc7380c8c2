"""Warehouse facts, marts, dashboard figures and file layouts, on made-up snapshots with the results written out."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from newslake.operators import warehouse as wh
from newslake.operators.gold import GOLD_SCHEMA
from newslake.plans.publish import publish

AT, RUN = datetime(2026, 3, 1), datetime(2026, 1, 1)
LATEST = ("a1", "S1", "Market up", "https://s.example/a", "2026-01-01T00:00:00Z", "neutral", "Oil", 0.5)


@pytest.fixture(scope="module")
def snapshots(spark):
    full = {
        "run_id": 1, "snapshot_path": "p1", "generated_at": "2026-01-01T00:00:00Z", "engine": "spark", "record_count": 4, "average_quality_score": 0.125,
        "articles_by_source": [("S1", 3), ("", 1), (None, 1)], "articles_by_topic": [("Oil", 3), ("Gas", 1)], "articles_by_sentiment": [("neutral", 4)],
        "articles_by_language": [("en", 4)], "articles_by_source_country": [("FR", 4)], "top_tags": [("x", 2)], "top_companies": [], "top_currencies": [],
        "top_countries_mentioned": [("FR", 1)], "average_sentiment_by_source": [("S1", 0.25, 3), (None, None, 1), ("", 0.5, 1)],
        "latest_articles": [LATEST, (*LATEST[:2], "again", *LATEST[3:]), (None, *LATEST[1:]), ("a2", None, "t", "u", "bad", None, None, None)],
    }
    schema = f"run_id long, snapshot_path string, {GOLD_SCHEMA}"
    names = spark.createDataFrame([], schema).columns
    empty = {"run_id": 2, "snapshot_path": "p2", "generated_at": "2026-01-02T00:00:00Z"}
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in (full, empty)], schema)


@pytest.fixture(scope="module")
def tables(spark, snapshots):
    runs = [(1, RUN, "spark", 4, Decimal("0.1250"), AT), (2, datetime(2026, 1, 2), "unknown", 0, Decimal(0), AT), (3, datetime(2026, 1, 2), "e", 0, Decimal(0), AT)]
    return {
        "dw_gold_runs": spark.createDataFrame(runs, wh.RUN_SCHEMA), "dw_metric_counts": wh.metric_counts(snapshots),
        "dw_source_sentiment": wh.source_sentiment_facts(snapshots), "dw_latest_articles": wh.latest_article_facts(snapshots),
        "dw_data_quality_checks": wh.check_facts(snapshots, AT),
    }


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_facts_merge_blank_names_and_keep_first_articles(tables):
    assert found(tables["dw_source_sentiment"], "run_id", "source", "average_sentiment_score", "article_count") == {
        (1, "S1", Decimal("0.2500"), 3), (1, "unknown", Decimal("0.0000"), 2)}
    assert found(tables["dw_latest_articles"], "run_id", "article_id", "title", "publication_timestamp", "quality_score") == {
        (1, "a1", "Market up", RUN, Decimal("0.5000")), (1, "a2", "t", None, None)}
    checks = tables["dw_data_quality_checks"]
    assert checks.where("run_id = 1").count() > 10 and found(checks, "checked_at") == {(AT,)}
