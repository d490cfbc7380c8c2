"""Entity ranks against a solved system of equations, and breaking stories on written-out messages."""

import datetime as dt
import json
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from newslake.operators.network import entity_ranks
from newslake.operators.stories import breaking_stories
from newslake.streaming.stories import current_stories, watch_mentions


def solved_ranks(articles):
    """The scores by solving the equations for all entities at once."""
    weights = Counter(pair for names in articles for pair in permutations(names, 2))
    nodes = sorted({a for a, _ in weights})
    at = {n: i for i, n in enumerate(nodes)}
    shares = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        shares[at[b], at[a]] = weight
    shares /= shares.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * shares, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


def test_entity_ranks_equal_the_solution(spark, silver_table):
    rng = np.random.default_rng(5)
    named = [sorted({f"P{int(i)}" for i in rng.zipf(1.6, 4) % 30}) for _ in range(60)]
    named += [["Hub", f"Leaf {i}"] for i in range(25)] + [["Left", "Right"], ["Alone"]]
    rows = [{"article_id": str(i), "people_mentioned": [*names, names[0], " ", None]} for i, names in enumerate(named)]
    found = {r.value: r for r in entity_ranks(silver_table(*rows)).collect()}
    expected = solved_ranks(named)
    assert found.keys() == expected.keys() and "Alone" not in found
    assert all(found[n].score == pytest.approx(s, rel=1e-3) for n, s in expected.items())
    assert (found["Hub"].article_count, found["Hub"].partner_count, found["Hub"].kind) == (25, 25, "people_mentioned")


def test_entity_ranks_tell_kinds_apart_and_accept_no_articles(spark, silver_table):
    row = {"article_id": "1", "people_mentioned": ["Chad"], "countries_mentioned": ["Chad"]}
    assert {(r.kind, r.score) for r in entity_ranks(silver_table(row)).collect()} == {("people_mentioned", 0.5), ("countries_mentioned", 0.5)}
    assert entity_ranks(silver_table(row).limit(0)).collect() == []


START = dt.datetime(2026, 4, 1, 5, 0)


def hours(n):
    return START + dt.timedelta(hours=n)


def test_a_wave_ends_after_more_than_the_silence(spark):
    times = [(0, "a"), (12, "b"), (24, "c"), (36.001, "a"), (37, "b"), (60, "a"), (61, "a"), (62, "c"), (63, "b")]
    rows = [("people_mentioned", "Ann", str(i), source, hours(h)) for i, (h, source) in enumerate(times)]
    mentions = spark.createDataFrame(rows, "kind string, value string, article_id string, source string, named_at timestamp")
    found = [tuple(r)[2:] for r in breaking_stories(mentions).orderBy("started_at").collect()]
    assert found == [(hours(0), hours(24), hours(24), 3, 3), (hours(60), hours(63), hours(63), 4, 3)]


def message(offset, hour, article, source, **entities):
    value = json.dumps({"metadata": {"article_id": article, "source": source}, "entities": entities})
    return ("news", 0, offset, None, value.encode(), hours(hour))


def test_late_and_repeated_messages_after_a_restart(spark, tmp_path):
    # Messages made up for this test.
    schema = "topic string, partition int, offset long, key binary, value binary, msg_time timestamp"
    first = [
        message(1, 5, "1", "a", companies_mentioned=["Acme", "Acme", " ", 7]),
        message(2, 3, "2", "b", companies_mentioned=["Acme"]),
        message(3, 3, "3", "", companies_mentioned=["Acme"]),
        message(4, 4, "4", "d", companies_mentioned="Acme"),
        ("news", 0, 5, None, b"[1]", hours(1)),
    ]
    second = [
        message(1, 5, "1", "a", companies_mentioned=["Acme"]),
        message(6, 1, "1", "a", companies_mentioned=["Acme"]),
        message(7, 6, "5", "c", companies_mentioned=["Acme"]),
    ]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    counts = []
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)
        watch_mentions(spark.readStream.schema(schema).parquet(topic), out, f"{out}/checkpoint")
        counts.append([tuple(r) for r in current_stories(spark, out).collect()])
    assert counts == [[], [("companies_mentioned", "Acme", hours(1), hours(6), hours(6), 3, 3)]]
