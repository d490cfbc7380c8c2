"""Warehouse tables and their rules, loads that stop halfway, and re-enriched layers. All rows are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from newslake.operators import warehouse as wh
from newslake.operators.gold import GOLD_SCHEMA

AT = datetime(2026, 3, 1)


@pytest.fixture
def snapshots(spark):
    schema = f"snapshot_path string, {GOLD_SCHEMA}"
    names = spark.createDataFrame([], schema).columns

    def make(*rows):
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    return make


def snapshot(path, at, source, **more):
    return {"snapshot_path": path, "generated_at": at, "engine": "spark", "record_count": 2, "average_quality_score": 0.5,
            "articles_by_source": source and [(source, 2)], "average_sentiment_by_source": source and [(source, 0.25, 2)],
            "latest_articles": source and [("a1", source, "t", "https://s.example/a", "2026-01-01T00:00:00Z", "neutral", "T", 0.5)], **more}


def test_every_rule_names_its_rows(spark):
    half, runs = Decimal("0.5"), wh.RUN_SCHEMA
    tables = {
        "dw_gold_runs": ([(1, AT, "e", 1, half, AT), (2, AT, None, -1, Decimal(2), AT), (3, datetime(2026, 4, 1), "e", 1, half, AT),
                          (3, datetime(2026, 4, 2), "e", 1, half, AT)], runs),
        "dw_metric_counts": ([(1, "m", "v", 1), (1, "m", "v", -1), (9, "m", "v", None)], "run_id long, metric_name string, value string, article_count long"),
        "dw_source_sentiment": ([(1, "s", Decimal("-1.5"), 1)], "run_id long, source string, average_sentiment_score decimal(8,4), article_count long"),
        "dw_latest_articles": ([(1, "a", None), (1, "b", Decimal("1.5")), (None, None, None)], "run_id long, article_id string, quality_score decimal(8,4)"),
        "dw_data_quality_checks": ([(1, "c", "d", "passed", "error", AT), (1, "c", "d", "odd", "grave", AT)],
                                   "run_id long, check_name string, dimension string, status string, severity string, checked_at timestamp"),
    }
    found = wh.constraint_violations({name: spark.createDataFrame(*rows) for name, rows in tables.items()}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("dw_gold_runs", "not_null", 2, "engine"), ("dw_gold_runs", "range", 2, "record_count"),
        ("dw_gold_runs", "range", 2, "average_quality_score"), ("dw_gold_runs", "primary_key", 3, "3"),
        ("dw_gold_runs", "unique", 1, "2026-03-01T00:00:00.000000Z"), ("dw_metric_counts", "range", 1, "article_count"),
        ("dw_metric_counts", "not_null", 9, "article_count"), ("dw_metric_counts", "primary_key", 1, "m|v"),
        ("dw_metric_counts", "foreign_key", 9, "9"), ("dw_source_sentiment", "range", 1, "average_sentiment_score"),
        ("dw_latest_articles", "range", 1, "quality_score"), ("dw_latest_articles", "not_null", None, "run_id"),
        ("dw_latest_articles", "not_null", None, "article_id"), ("dw_data_quality_checks", "enum", 1, "status"),
        ("dw_data_quality_checks", "enum", 1, "severity"),
    ], key=str)


def test_runs_keep_their_ids_and_take_the_last_snapshot(spark, snapshots):
    old = spark.createDataFrame([(7, datetime(2026, 1, 1), "old", 1, Decimal("0.1"), AT), (8, datetime(2025, 1, 1), "old", 1, Decimal("0.1"), AT)], wh.RUN_SCHEMA)
    new = snapshots(snapshot("p1", "2026-01-01T00:00:00Z", "A"), snapshot("p2", "2026-01-01T01:00:00+01:00", "A", record_count=5, engine=""),
                    snapshot("p3", "1970-01-01T00:00:01Z", "A", average_quality_score=None))
    found = {r.run_id: (r.engine, r.record_count, r.average_quality_score) for r in wh.upsert_runs(old, new, AT).collect()}
    assert found == {7: ("unknown", 5, Decimal("0.5000")), 8: ("old", 1, Decimal("0.1000")), 1_000_000: ("spark", 2, Decimal("0.0000"))}


def article(i, **more):
    return {"article_id": i, "silver_processed_at": datetime(2026, 1, 1, 5), "title": "Oil profit in Morocco", "sentiment": "neutral",
            "content": "Atlas Bank said the dollar and oil gain. Jane Smith agrees.", "keyword_frequency": {"old": 1}, **more}
