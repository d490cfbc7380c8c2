"""Deduplication and the gold snapshot on small hand-built silver rows."""

from datetime import datetime

from newslake.operators import gold, silver
from newslake.plans.publish import build_gold

SCHEMA = silver.SILVER_SCHEMA


def _row(aid, source="A", processed=datetime(2026, 1, 1, 1), obj="o1", url=None, title="t", quality=0.5,
         sentiment=0.1, topic="Banking", tags=None, pub=None):
    values = {c: None for c in silver.SILVER_COLUMNS}
    values.update(
        article_id=aid, source=source, silver_processed_at=processed, bronze_object=obj,
        url=url or f"https://x.example/{aid}", title=title, quality_score=quality, sentiment_score=sentiment,
        topic=topic, tags=tags or [], companies_mentioned=[], countries_mentioned=[], currencies_mentioned=[],
        people_mentioned=[], missing_fields=[], keyword_frequency={}, publication_timestamp=pub,
    )
    return tuple(values[c] for c in silver.SILVER_COLUMNS)


def test_keep_first_prefers_earliest_then_object(spark):
    rows = [
        _row("a", processed=datetime(2026, 1, 2), title="late"),
        _row("a", processed=datetime(2026, 1, 1), obj="o2", title="early-o2"),
        _row("a", processed=datetime(2026, 1, 1), obj="o1", title="early-o1"),
        _row("b", processed=None, title="null-time"),
        _row("b", processed=datetime(2026, 1, 3), title="timed"),
        _row("", title="no id"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.article_id: r.title for r in silver.keep_first_per_article(df).collect()}
    assert got == {"a": "early-o1", "b": "timed"}


def test_snapshot_sections_and_empty_input(spark):
    rows = [
        _row("a", source="S1", tags=["x", " x", "", None, "y"], quality=0.5, pub=datetime(2026, 1, 5)),
        _row("b", source="S1", tags=["x"], quality=1.0, pub=datetime(2026, 1, 6)),
        _row("c", source=None, tags=["y"], quality=None, sentiment=None),
    ]
    snap = build_gold(spark.createDataFrame(rows, SCHEMA), "2026-01-07T00:00:00Z").collect()[0]
    assert snap.record_count == 3
    assert snap.average_quality_score == 0.75
    assert [(e.value, e["count"]) for e in snap.articles_by_source] == [("S1", 2), ("unknown", 1)]
    assert [(e.value, e["count"]) for e in snap.top_tags] == [("x", 2), ("y", 2), (" x", 1)]
    assert [e.source for e in snap.average_sentiment_by_source] == [None, "S1"]
    assert [e.article_id for e in snap.latest_articles][:2] == ["b", "a"]
    assert snap.latest_articles[0].publication_timestamp == "2026-01-06T00:00:00Z"
    empty = build_gold(spark.createDataFrame([], SCHEMA), "2026-01-07T00:00:00Z").collect()[0]
    assert empty.record_count == 0 and empty.average_quality_score == 0.0
    assert empty.articles_by_source == [] and empty.latest_articles == []


def test_top_counts_limit_and_order(spark):
    rows = [_row(str(i), source=f"S{i % 3}") for i in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.rank, r.value, r["count"]) for r in gold.top_counts(df, 2, ("source",)).orderBy("rank").collect()]
    assert got == [(1, "S0", 3), (2, "S1", 2)]
