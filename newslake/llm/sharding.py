"""Shards of near equal size, cut from records in the order of a key.

A size-weighted sample of keys gives splitters, which cut the key range into many ranges of like size;
those that turn out too full are sampled again and divided. Only the few ranges in which one shard
ends and the next begins are summed up record by record. Records with equal content have neighbouring
keys, so they share a shard unless they are too many for that.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.session import stored

#: Records that one range holds, about; a range is ordered by one task.
RANGE_RECORDS = 50_000
#: Ranges for each shard, at least.
SHARD_RANGES = 8
#: Sampled keys for each range.
SAMPLED_KEYS = 50
#: The low bits of a key tell records of equal content apart.
RECORD_BITS = 24
#: The part of a shard's size by which a cut may move so that equal records stay together.
SLACK = 0.005


def range_number(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are not above the key."""
    bounds = np.array(splitters, np.int64)

    @F.pandas_udf("long")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right"))

    return number(key)


def sampled_splitters(keys: DataFrame, ranges: int, seed: int = 0) -> list[int]:
    """Keys that cut ``keys`` (key, size) into ``ranges`` parts with about equal shares of sizes and records."""
    size, records = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if not records:
        return []
    wanted = ranges * SAMPLED_KEYS
    share = (F.col("size") / max(size, 1) + 1 / records) / 2
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    # A record of more than one sample's share always comes, with its full weight.
    drawn = keys.select("key", F.greatest(share, F.lit(1 / wanted)).alias("weight")).where(chance < share * wanted)
    sample = drawn.orderBy("key").toPandas()
    if sample.empty:
        return []
    reached = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    splitters = sorted(set(sample["key"].to_numpy()[at].tolist()))
    # The first splitter within equal records moves to their start; only where they fill whole ranges do others follow.
    groups = [s >> RECORD_BITS for s in splitters]
    return sorted({s if i and groups[i - 1] == g else g << RECORD_BITS for i, (s, g) in enumerate(zip(splitters, groups))})


def _measured(keys: DataFrame, splitters: list[int]) -> pd.DataFrame:
    """Size, records and distinct ends of every range that holds records."""
    ranged = keys.groupBy(range_number(F.col("key"), splitters).alias("range"))
    return ranged.agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("records"), F.min("key").alias("low"), F.max("key").alias("high")
    ).orderBy("range").toPandas()


def balanced_splitters(keys: DataFrame, ranges: int) -> list[int]:
    """Splitters of about ``ranges`` ranges, none of which has over three times its share unless all its keys are equal."""
    splitters = sampled_splitters(keys, ranges)
    for seed in range(1, 64):
        found = _measured(keys, splitters)
        share = np.maximum(found["size"] / max(found["size"].sum(), 1), found["records"] / max(found["records"].sum(), 1)) * ranges
        full = found[(share > 3) & (found["low"] < found["high"])]
        if full.empty:
            break
        added = set()
        for low, high, parts in zip(full["low"], full["high"], share[full.index]):
            inner = sampled_splitters(keys.where(F.col("key").between(int(low), int(high))), math.ceil(parts), seed)
            added |= {s for s in inner if low < s <= high}
        if added <= set(splitters):
            added = {int(high) for high in full["high"]}
        splitters = sorted({*splitters, *added})
    return splitters


def shard_cuts(keys: DataFrame, splitters: list[int], shards: int) -> list[int]:
    """The first key of every shard but the first."""
    found = _measured(keys, splitters)
    total, before = int(found["size"].sum()), found["size"].cumsum() - found["size"]
    goals = [total * i / shards for i in range(1, shards)]
    at = [int(np.searchsorted(before, goal, "right")) - 1 for goal in goals]
    places = [(int(found["range"][i]), float(goal - before[i])) for i, goal in zip(at, goals)]
    ranged = keys.select("key", "size", range_number(F.col("key"), splitters).alias("range"))
    ends = ranged.where(F.col("range").isin([r for r, _ in places]))
    alike = F.shiftright("key", RECORD_BITS)
    running = ends.groupBy("range", alike.alias("alike"), "key").agg(F.sum("size").alias("size")).withColumn(
        "upto", F.sum("size").over(Window.partitionBy("range").orderBy("key"))
    )
    same = Window.partitionBy("range", "alike")
    running = running.withColumn("first", F.min(F.col("upto") - F.col("size")).over(same)).withColumn("last", F.max("upto").over(same))
    goal = keys.sparkSession.createDataFrame([(r, g) for r, g in places], "range long, goal double")
    met = running.join(F.broadcast(goal), "range").where("upto - size <= goal and goal < upto").collect()
    cuts = []
    for row in met:
        start, end = row.alike << RECORD_BITS, row.alike + 1 << RECORD_BITS
        edges = [(abs(row.first - row.goal), start), (abs(row.last - row.goal), end)]
        away, edge = min(edges)
        near = (row.upto - row.size + row.upto) / 2 > row.goal
        cuts.append(edge if away <= SLACK * total / shards else row.key if near else row.key + 1)
    return sorted(cuts)


def shard_records(records: DataFrame, size: Column, content: Column, record_id: Column, shards: int = 8) -> DataFrame:
    """``records`` with the ``shard`` each belongs to (from 0) and its ``slot`` there (gapless from 0).

    The sums of ``size`` over the shards are as equal as single records allow, give or take half a per
    cent where that keeps records of equal ``content`` together. Records come back partitioned by ranges
    of a key made of ``content`` and ``record_id``, so shards can be written as they are.

    Nulls in any column are values like others. Repeated rows keep a slot each, and an empty table stays
    empty. With fewer records than shards, some shards are empty. Other columns may have any name but
    those of the two results and ``__key``.
    """
    inner = F.xxhash64(record_id).bitwiseAND((1 << RECORD_BITS) - 1)
    key = F.shiftleft(F.shiftright(F.xxhash64(content), RECORD_BITS), RECORD_BITS).bitwiseOR(inner)
    keyed = records.withColumn("__key", key)
    keys = stored(keyed.select(F.col("__key").alias("key"), size.cast("long").alias("size")))
    ranges = max(shards * SHARD_RANGES, math.ceil(keys.count() / RANGE_RECORDS))
    splitters = balanced_splitters(keys, ranges)
    cuts = shard_cuts(keys, splitters, shards) if splitters else []
    splitters = sorted({*splitters, *cuts})
    found = _measured(keys, splitters)
    found["shard"] = np.searchsorted(cuts, found["low"], "right") if len(found) else []
    found["before"] = found.groupby("shard")["records"].cumsum() - found["records"]
    rows = [tuple(map(int, r)) for r in found[["range", "shard", "before"]].itertuples(index=False)]
    places = F.broadcast(records.sparkSession.createDataFrame(rows, "__range long, shard int, __before long"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy("__key")) - 1
    ranged = keyed.withColumn("__range", range_number(F.col("__key"), splitters)).withColumn("__within", within)
    placed = ranged.join(places, "__range").withColumn("slot", F.col("__before") + F.col("__within"))
    return placed.select(*[placed[f"`{c}`"] for c in records.columns], "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near equal bytes, each text counting one byte more than it has."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_records(documents, size, text, F.col("doc_id"), shards).select(
        "doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
