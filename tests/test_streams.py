"""Streams: order of arrival, restarts, sending of events and tables of several files. All rows are made up."""

import json
from datetime import datetime

import pytest
from newslake.operators.gold import GOLD_SCHEMA
from newslake.plans.gold_reports import reload_details
from newslake.plans.silver_reports import gold_totals
from newslake.sources.tables import stream_table
from newslake.streaming import events, urls

SOURCES = "source string, country string, language string, homepage_url string, default_author string, url_rule string, sitemap_rule string"
FETCHES = "fetch_id long, source string, url string, kind string, body binary, charset string, error string, fetched_at timestamp"


def _line(article: str, title: str) -> str:
    event = {"metadata": {"article_id": article, "source": "S"}, "article": {"url": f"https://s.example/{article}", "title": title},
             "quality": {"is_valid": True}}
    return json.dumps(event) + "\n"


@pytest.fixture
def sources(spark):
    return spark.createDataFrame([("S", "FR", "fr", "https://s.example", None, None, None)], SOURCES)


def _fetches(*rows):
    return [(i, "S", url, "article", body, None, error, datetime(2026, 1, 1, i)) for i, url, body, error in rows]


PAGE = b"<html><h1>Bank profit</h1><p>Shares of the bank rose on strong profit growth in the quarter.</p></html>"


def test_events_are_sent_once_and_again_only_after_a_failure(spark, sources, tmp_path):
    table, out = tmp_path / "fetch_log.parquet", str(tmp_path / "out")
    seen = spark.createDataFrame([("https://s.example/old",)], "url string")
    sent = []

    def land(*rows):
        spark.createDataFrame(_fetches(*rows), FETCHES).coalesce(1).write.mode("append").parquet(str(table))

    def run(send):
        stream = stream_table(spark, str(tmp_path), "fetch_log")
        events.collect(spark, stream, sources, seen, out, "2026-01-02 00:00:00", send=send)
        return {r.url.rpartition("/")[2]: r.seen for r in events.logged_events(spark, out).collect()}

    def fail(messages):
        raise ConnectionError("made up for the test")

    def take(messages):
        sent.extend(json.loads(bytes(r.value))["article"]["url"].rpartition("/")[2] for r in messages.collect())

    land((1, "https://s.example/one", PAGE, None), (2, "https://s.example/old", PAGE, None))
    assert run(fail) == {"one": False}
    assert run(take) == {"one": True} and sent == ["one"]
    land((3, "https://s.example/one", PAGE, None), (4, "https://s.example/two", None, "timeout"))
    assert run(take) == {"one": True, "two": True} and sent == ["one", "two"]


def test_first_fetches_of_new_urls_are_found_within_spark(spark):
    def at(hour):
        return datetime(2026, 1, 1, hour)

    rows = [("a", 3, "S", at(2), False, "f"), ("a", 2, "S", at(2), True, "g"), ("a", 1, "S", None, False, "f"), ("b", 4, "S", at(1), False, "f"),
            ("b", None, None, None, None, None), ("c", 5, None, at(3), False, "f")]
    found = urls.first_fetches(spark.createDataFrame(rows, f"{urls.EMITTED}, file string"))
    assert sorted(map(tuple, found.collect())) == [("a", 2, "S", at(2), True, "g"), ("c", 5, None, at(3), False, "f")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_a_failing_webhook_does_not_hold_events_back(spark, sources, tmp_path):
    spark.createDataFrame(_fetches((2, "https://s.example/one", None, "later"), (1, "https://s.example/one", PAGE, None)), FETCHES).write.parquet(
        str(tmp_path / "fetch_log.parquet"))
    told = []

    def notify(rows):
        told.extend(r.url for r in rows.collect())
        raise ConnectionError("made up for the test")

    emitted = events.collect(spark, stream_table(spark, str(tmp_path), "fetch_log"), sources, spark.createDataFrame([], "url string"),
                             str(tmp_path / "out"), "2026-01-02 00:00:00", notify=notify)
    assert [(r.fetch_id, r.fetch_error) for r in emitted.collect()] == [(1, False)]
    assert told == ["https://s.example/one"]
    assert [r.seen for r in events.logged_events(spark, str(tmp_path / "out")).collect()] == [True]


def test_reload_replaces_all_details_and_clears_emptied_runs(spark, tmp_path):
    def snapshot(run, source):
        return {"run_id": run, "snapshot_path": f"p{run}", "articles_by_source": source and [(source, 2)]}

    schema = f"run_id long, snapshot_path string, {GOLD_SCHEMA}"
    names = spark.createDataFrame([], schema).columns

    def table(*rows):
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    before = table(snapshot(1, "A"), snapshot(2, "B"), snapshot(3, "C"))
    after = table(snapshot(1, "Z"), snapshot(2, None))
    for attempt in "12":
        tables = reload_details(spark, before, after, str(tmp_path / attempt))
        rows = tables["dw_metric_counts"].where("metric_name like '%source'").select("run_id", "value", "article_count")
        assert sorted(map(tuple, rows.collect())) == [(1, "Z", 2), (3, "C", 2)]
    assert {r.run_id for r in spark.read.parquet(str(tmp_path / "1" / "dw_metric_counts")).collect()} == {1, 3}
    assert tables["dw_source_sentiment"].count() == 0
    assert {r.run_id for r in tables["dw_data_quality_checks"].collect()} == {1, 2, 3}


def test_totals_do_not_read_article_texts(spark, data_root):
    plan = gold_totals(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "quality_score" in plan and "content" not in plan
