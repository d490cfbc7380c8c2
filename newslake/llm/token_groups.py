"""Set-similarity join of texts by a token-group matrix.

Texts become sets of word n-grams. Similar sets are partitioned into groups; for each group the
union of its members' tokens is kept (a row of the token-group matrix). The number of a query's
tokens in that union bounds its overlap with every member, so a group is opened, and its members
are compared exactly, only where the bound reaches the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.words import blocks, distinct, find_words, mix, ngrams
from newslake.operators.components import connected_components
from newslake.session import stored

#: Chance that two sets exactly at the threshold never meet in a band.
MISS = 1e-7
#: Members of one group; larger families of similar sets are split into several groups.
GROUP_SETS = 512


def bands_for(threshold: float) -> tuple[int, int]:
    """(bands, rows a band) with which sets at the threshold share a band but for a chance of MISS."""
    rows = max(1, round(math.log(1 / 3) / math.log(threshold))) if threshold < 1 else 1
    return max(1, math.ceil(math.log(MISS) / math.log(1 - min(threshold**rows, 1 - 1e-9)))), rows


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as the one shingle; one without words has none.
    """
    hashes, _, _, bounds, _ = find_words(texts)
    grams, ends = ngrams(hashes, bounds, size)
    sets = []
    for row in range(len(texts)):
        count = int(bounds[row + 1] - bounds[row])
        if 0 < count < size:
            sets.append(ngrams(hashes[bounds[row] : bounds[row + 1]], np.array([0, count]), count)[0])
        else:
            sets.append(distinct(grams[ends[row] : ends[row + 1]]))
    return sets


def set_key(tokens: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))]))[0].astype(np.int64))


def _describe(size: int, bands: int, rows: int):
    """Arrow batches of (id, text) to (id, n_shingles, set_key, bands): min-hashes joined by band."""

    def run(batches):
        odd = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                least = np.full((len(sets), bands * rows), 0xFFFFFFFF, np.uint32)
                for row, tokens in enumerate(sets):
                    short = (tokens >> np.uint64(32)).astype(np.uint32)
                    for at in range(0, len(short), 1024):
                        np.minimum((short[at : at + 1024, None] * odd).min(axis=0), least[row], out=least[row])
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands)).copy()
                for i in range(rows):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, i::rows])
                offsets = np.arange(0, key.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_key(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(key.ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "set_key", "bands"],
                )

    return run


class TokenGroup:
    """The members of one group, their token union, and which members hold each token."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        self.union, first = np.unique(tokens[order], return_index=True)
        self.first = np.append(first, len(tokens))
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def links(self, query: np.ndarray, threshold: float) -> np.ndarray:
        """Members whose Jaccard similarity to ``query`` is at least ``threshold``."""
        at = np.searchsorted(self.union, query)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == query] if len(self.union) else at[:0]
        if len(at) < threshold * len(query) - 1e-9:
            return at[:0]
        counts = self.first[at + 1] - self.first[at]
        spots = np.arange(counts.sum()) + np.repeat(self.first[at] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.holders[spots], minlength=len(self.sizes))
        return np.flatnonzero(shared >= threshold * (self.sizes + len(query) - shared) - 1e-9)


def group_links(kept: list, guests: list | None, threshold: float) -> list[tuple]:
    """(id, root, links) of the linked sets among ``kept``, or between ``kept`` and ``guests``.

    Both are lists of (id, copies, tokens). Linked sets share a root; ``links`` counts the
    documents (copies) that a set is linked to.
    """
    group = TokenGroup([tokens for _, _, tokens in kept])
    nodes = kept + (guests or [])
    shift = 0 if guests is None else len(kept)
    root, links = list(range(len(nodes))), [0] * len(nodes)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, (_, copies, tokens) in enumerate(nodes[shift:], shift):
        for j in group.links(tokens, threshold):
            if guests is None and j >= i:
                break
            links[i] += kept[j][1]
            links[j] += copies
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    return [(nodes[i][0], nodes[top(i)][0], n) for i, n in enumerate(links) if n]


def _compare(size: int, threshold: float, id_type: pa.DataType):
    """One cell's texts to the links between them; families are kept apart.

    Side 0 is a group compared within itself; sides 1 and 2 are two groups compared with each other.
    """

    def run(table: pa.Table) -> pa.Table:
        sides: dict = {}
        table = table.combine_chunks()
        columns = [table.column(c).to_pylist() for c in ("id", "set_key", "family", "side", "copies")]
        for batch in table.to_batches():
            for row, tokens in enumerate(shingle_sets(batch.column("text"), size)):
                node, key, family, side, copies = (c[row] for c in columns)
                if key == set_key(tokens):
                    sides.setdefault(family, ({}, {}, {}))[side][node] = (node, copies, tokens)
            columns = [c[len(batch) :] for c in columns]
        found = []
        for family in sorted(sides):
            alone, kept, guests = (list(s.values()) for s in sides[family])
            found += group_links(alone, None, threshold) + group_links(kept, guests, threshold)
        names = ("id", "root", "links")
        kinds = (id_type, id_type, pa.int64())
        return pa.table({n: pa.array([f[i] for f in found], t) for i, (n, t) in enumerate(zip(names, kinds))})

    return run


def similarity_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row a document: (id, n_shingles, component_id, n_links).

    Two documents are linked when the Jaccard similarity of their ``size``-word shingle sets is at
    least ``threshold``; ``component_id`` is the smallest id reachable by links, and ``n_links`` the
    number of documents linked directly.

    Equal sets are compared once, however many copies there are. Min-hash bands bring similar sets
    into families (two sets at the threshold are missed with a chance of ``MISS``); families are
    partitioned into groups of at most about ``GROUP_SETS`` members, and every group is asked for
    the links of every other in its family. Only links are returned from there, never pairs that
    merely share a token.

    A null or wordless text has no shingles and no links and is its own component. Rows with a null
    id are left out. Rows that repeat an id give a row each; extra columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    bands, rows = bands_for(threshold)
    described = stored(
        docs.mapInArrow(_describe(size, bands, rows), f"id {kind}, n_shingles long, set_key long, bands array<long>")
    )
    filled = described.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    banded = filled.join(classes, (F.col("id") == F.col("first")) & (filled.set_key == classes.set_key)).select(
        "first", F.explode("bands").alias("band")
    )
    leaders = banded.groupBy("band").agg(F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last")
    met = banded.join(leaders, "band").where("first > leader").select(F.col("leader").alias("a"), F.col("first").alias("b"))
    families = connected_components(met.distinct())
    links = stored(_family_links(spark, docs, families, classes, size, threshold, kind, id_type))
    labels = connected_components(links.select(F.col("root").alias("a"), F.col("id").alias("b")))
    degrees = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    named = (
        classes.join(labels.withColumnRenamed("node", "first"), "first", "left")
        .join(degrees, "first", "left")
        .select(
            "set_key",
            "n_shingles",
            F.coalesce("component", "first").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return described.join(named, ["set_key", "n_shingles"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _family_links(
    spark: SparkSession, docs: DataFrame, families: DataFrame, classes: DataFrame, size: int, threshold: float, kind: str, id_type: pa.DataType
) -> DataFrame:
    """(id, root, links) of all linked sets, found group by group."""
    counts = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    placed = stored(
        families.join(counts, "component").withColumn("groups", F.ceil(F.col("members") / GROUP_SETS)).select(
            F.col("node").alias("first"),
            F.col("component").alias("family"),
            "groups",
            F.pmod(F.xxhash64("node"), F.col("groups")).alias("own"),
        )
    )
    cells = max(1, placed.count() // GROUP_SETS)
    # A small family lies whole in a cell that it shares with others; of a larger one, each pair of groups has a cell.
    meetings = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    visits = placed.join(classes, "first").select("first", "family", "groups", "own", "copies", "set_key", meetings.alias("other"))
    visits = visits.select(
        F.col("first").alias("id"),
        "family",
        "copies",
        "set_key",
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        F.when(F.col("groups") == 1, F.pmod(F.xxhash64("family"), F.lit(cells)))
        .otherwise(F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))
        .alias("cell"),
    )
    texts = docs.join(visits.hint("shuffle_hash"), "id")
    return texts.groupBy("cell").applyInArrow(_compare(size, threshold, id_type), f"id {kind}, root {kind}, links long")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return similarity_components(spark.read.parquet(f"{folder}/documents.parquet"), size=3, threshold=0.9)
