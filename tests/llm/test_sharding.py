"""Sharding on small made-up records."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslake.llm import sharding

SCHEMA = "doc_id long, text string, size string, key string"  # ``size`` and ``key`` clash with inner names


def shard(spark, rows, shards=4):
    text = F.coalesce("text", F.lit(""))
    records = spark.createDataFrame(rows, SCHEMA)
    found = sharding.shard_records(records, F.length(text) + 1, text, F.col("doc_id"), shards)
    assert found.columns == [*records.columns, "shard", "slot"]
    return found.collect()


@pytest.fixture(scope="module")
def rows():
    """Texts of many lengths, a third of them the same, with small groups of copies, nulls and repeated rows."""
    made = [(i, f"made-up text {i // 3} " * (i % 40), "s", None) for i in range(1200)]
    made += [(5000 + i, "the hot text", None, "k") for i in range(700)]
    return made + [(None, None, None, None), (None, "", None, None)] * 3 + made[:5]


@pytest.mark.parametrize("records", [50_000, 40])
def test_shards_are_equal_and_gapless(spark, rows, monkeypatch, records):
    monkeypatch.setattr(sharding, "RANGE_RECORDS", records)
    found = shard(spark, rows)
    assert Counter(tuple(r)[:4] for r in found) == Counter(rows)
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r.shard] += len(r.text or "") + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest, mean = max(len(r[1] or "") for r in rows) + 1, sum(sizes.values()) / 4
    assert len(sizes) == 4 and max(abs(s - mean) for s in sizes.values()) <= longest + 2 * sharding.SLACK * mean
    shards_of = {}
    for r in found:
        shards_of.setdefault(r.text, set()).add(r.shard)
    assert sum(len(s) - 1 for s in shards_of.values()) <= 3


def test_full_ranges_are_divided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLED_KEYS", 1)
    keys = spark.range(4000).select((F.col("id") * F.col("id")).alias("key"), F.lit(3).cast("long").alias("size"))
    splitters = sharding.balanced_splitters(keys, 20)
    assert sharding._measured(keys, splitters)["records"].max() <= 3 * 4000 / 20


def test_few_or_no_records(spark):
    assert shard(spark, []) == []
    assert sorted((r.doc_id, r.slot) for r in shard(spark, [(1, "a", None, None)])) == [(1, 0)]
    assert len(shard(spark, [(1, "same", None, None)] * 9)) == 9
