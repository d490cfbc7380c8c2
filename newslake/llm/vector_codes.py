"""Compression of vectors to one codebook index for each of a few parts.

Distances to a codebook are found on a trie of the distinct parts: parts that begin with the same
components share the sums of squared differences so far, one for each entry, and only the leaves pick
the nearest entry. Rows are never shuffled; a round of learning sends every task's sums for each entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.vectors import lists_of, matrix, measure, usable_vectors
from newslake.session import stored

#: Neighbouring leaves of the trie that are walked together.
RUN_LEAVES = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each part; ties go to the lower index."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    differs = ordered[1:] != ordered[:-1]
    new = np.concatenate([[True], differs.any(axis=1)])
    leaves = ordered[new]
    # How many components a leaf has in common with the one before it.
    shared = np.concatenate([[0], differs.argmax(axis=1)[new[1:]]])
    index, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), RUN_LEAVES):
        run, depth = leaves[start : start + RUN_LEAVES], shared[start : start + RUN_LEAVES].copy()
        depth[0] = 0
        sums, branch = np.zeros((1, len(entries)), parts.dtype), np.zeros(len(run), np.int64)
        for level in range(parts.shape[1]):
            begins = depth <= level
            heads = np.flatnonzero(begins)
            step = run[heads, level, None] - entries[:, level]
            step *= step
            step += sums if len(sums) == len(heads) else sums[branch[heads]]
            sums, branch = step, np.cumsum(begins) - 1
        nearest = sums.argmin(axis=1)
        index[start : start + RUN_LEAVES] = nearest
        distance[start : start + RUN_LEAVES] = sums[np.arange(len(run)), nearest]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return index[leaf], distance[leaf]


def _points(width: int, scale: int):
    def run(batches):
        for batch in batches:
            points = np.floor(matrix(batch.column("vector"), width) * scale).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists_of(points)], ["id", "label", "point"])

    return run


def _entry_sums(codebooks: np.ndarray):
    """Points to (part, entry, n, sums) of the points next to each entry, once for each task."""
    parts, entries, size = codebooks.shape

    def run(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = matrix(batch.column("point"), parts * size).astype(codebooks.dtype)
            for p in range(parts if len(points) else 0):
                part = points[:, p * size : (p + 1) * size]
                index, _ = nearest_entries(part, codebooks[p])
                counts[p] += np.bincount(index, minlength=entries)
                by_entry = np.argsort(index, kind="stable")
                used, first = np.unique(index[by_entry], return_index=True)
                sums[p, used] += np.add.reduceat(part[by_entry], first, axis=0, dtype=np.int64)
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists_of(sums[part, entry])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    return run


def _encoded(codebooks: np.ndarray):
    parts, _, size = codebooks.shape

    def run(batches):
        for batch in batches:
            points = matrix(batch.column("point"), parts * size).astype(codebooks.dtype)
            code, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
            for p in range(parts if len(points) else 0):
                code[:, p], distance = nearest_entries(points[:, p * size : (p + 1) * size], codebooks[p])
                error += distance
            ends = np.arange(len(points) + 1, dtype=np.int32) * 2 * parts
            codes = pa.Array.from_buffers(pa.string(), len(points), [None, pa.py_buffer(ends), pa.py_buffer(code.tobytes().hex().encode())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), codes, pa.array(error)], ["id", "label", "code", "error"])

    return run


def learn_codebooks(points: DataFrame, width: int, kind: type, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component), from ``points`` (id, label, point of ``width`` components).

    They start as the parts of the rows with the smallest ids. Each round puts every part to its nearest
    entry and moves the entry to the rounded-down mean of its parts; unused entries stay.
    """
    first = points.orderBy("id", "point").limit(entries).select("point").toArrow().combine_chunks()["point"].combine_chunks()
    codebooks = matrix(first, width).astype(kind).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    means = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
    for _ in range(rounds):
        sums = points.mapInArrow(_entry_sums(codebooks), "part long, entry long, n long, sums array<long>")
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *means).collect():
            codebooks[part, entry] = np.array(total) // n
    return codebooks


def compress_vectors(
    table: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) of every vector.

    Components count as floor(scale * x). ``code`` holds the index of each part's entry as two hex
    digits, ``error`` the squared distance to the entries, ``label_error`` its sum over all rows of the
    label (nulls are one label), and ``codebooks_sha256`` the hash of all entries' components.

    Rows without an id, and those whose vector is null or holds a null or non-finite component, are left
    out. Vectors are continued with zeros to the length of the longest, and that to a multiple of
    ``parts``. Each repeated row counts and is returned. An empty table gives an empty result.
    Components so large that distances could not be exact are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits name at most 256 entries")
    vectors = usable_vectors(table, id_col, vector_col, label_col)
    rows, width, reach = measure(vectors)
    if not rows:
        return table.sparkSession.createDataFrame([], f"{id_col} long, {CODE_COLUMNS}")
    size = max(1, -(-width // parts))
    furthest = size * parts * (2 * reach * scale + 2) ** 2
    if furthest >= 2**62 or reach * scale >= 2**31:
        raise ValueError("the components are too large for exact distances")
    label = vectors.schema["label"].dataType.simpleString()
    points = stored(vectors.mapInArrow(_points(size * parts, scale), f"id long, label {label}, point array<int>"))
    codebooks = learn_codebooks(points, size * parts, np.int32 if furthest < 2**31 else np.int64, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    encoded = stored(points.mapInArrow(_encoded(codebooks), f"id long, label {label}, code string, error long"))
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


CODE_COLUMNS = "code string, error long, label_error long, codebooks_sha256 string"


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
