"""Hard negatives: for an anchor and each of its best rows of the same label, similar rows of other labels.

Candidates lie in Parquet in the order of a Hilbert curve, in blocks of neighbours. A zone map
holds every block's least and greatest value in each dimension. Interval arithmetic on it bounds the
scores that an anchor can reach in a block, so only blocks that can hold a row of one of the anchor's
score windows are read and scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.vectors import lists_of, matrix, measure, usable_vectors
from newslake.session import new_work_dir, stored

#: Rows of a block, as a power of two.
BLOCK_BITS = 12
#: Anchors that are held at once by the driver and by every task; more are searched in several passes.
PASS_ANCHORS = 16_384
#: Bytes of vectors in a file of blocks.
FILE_BYTES = 64 << 20
#: Scores that a task computes at once.
TILE_SCORES = 2_000_000
#: Halvings of each dimension that the curve follows.
CURVE_BITS = 2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid of 2**bits cells a side, as rows of bytes.

    From the coarsest halving down, every dimension either flips or swaps the finer bits of the first
    one, which turns the curve's inner copies so that they join; a Gray code then numbers the cells.
    """
    axes = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(bit) & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer).astype(np.uint32)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint32(bit) & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turn
    planes = [(axes >> np.uint32(bit) & 1).T for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _keyed(width: int, reach: float, scale: int):
    """Rows to whole-number points with their place on the curve."""

    def run(batches):
        for batch in batches:
            values = matrix(batch.column("vector"), width)
            cells = np.clip((values / reach + 1) * (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells, CURVE_BITS)
            ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            places = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])
            points = lists_of(np.floor(values * scale).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), points, places], ["id", "label", "point", "place"])

    return run


def _runs(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """(block, rows, points) for each run of rows of one block."""
    blocks = np.array(batch.column("block"))
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rows = batch.slice(start, end - start)
        yield int(blocks[start]), rows, matrix(rows.column("point"), width)


def _zones(width: int):
    """Blocks to the boxes around their points; a block that was read in parts has several."""

    def run(batches):
        for batch in batches:
            for block, _, points in _runs(batch, width):
                lows, highs = points.min(axis=0)[None], points.max(axis=0)[None]
                yield pa.RecordBatch.from_arrays([pa.array([block]), lists_of(lows), lists_of(highs)], ["block", "lows", "highs"])

    return run


@dataclass
class Windows:
    """Score windows of anchors: those of ``same`` label are searched for, or all others."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    positives: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same: bool

    def reachable(self, lows: np.ndarray, highs: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Which windows (rows) may hold a score of a point in which boxes (columns)."""
        up, down = np.maximum(self.points, 0), np.minimum(self.points, 0)
        most = up @ highs.T + down @ lows.T
        least = up @ lows.T + down @ highs.T
        return (most >= floors[:, None]) & (least <= self.highs[:, None])


def _reachable_blocks(windows: Windows, width: int):
    def run(batches):
        for batch in batches:
            lows, highs = (matrix(batch.column(c), width).astype(np.float64) for c in ("lows", "highs"))
            step = max(1, TILE_SCORES // max(1, len(lows)))
            found = np.zeros(len(lows), bool)
            for at in range(0, len(windows.ids), step):
                part = Windows(*(getattr(windows, f)[at : at + step] for f in ("ids", "labels", "points", "positives", "lows", "highs")), windows.same)
                found |= part.reachable(lows, highs, part.lows).any(axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("block").filter(pa.array(found))], ["block"])

    return run


def _best(windows: Windows, width: int, k: int):
    """Blocks to the first ``k`` rows of each window among those that the task reads."""

    def run(batches):
        count = len(windows.ids)
        scores, ids = np.full((count, k), -np.inf), np.zeros((count, k), np.int64)
        floors = windows.lows.copy()
        for batch in batches:
            for _, rows, points in _runs(batch, width):
                order = np.argsort(np.array(rows.column("id")), kind="stable")
                row_ids, labels = np.array(rows.column("id"))[order], np.array(rows.column("label"))[order]
                points = points[order].astype(windows.points.dtype)
                near = np.flatnonzero(windows.reachable(points.min(axis=0)[None], points.max(axis=0)[None], floors)[:, 0])
                for at in range(0, len(near), max(1, TILE_SCORES // len(points))):
                    part = near[at : at + max(1, TILE_SCORES // len(points))]
                    found = windows.points[part] @ points.T
                    fits = (found >= floors[part, None]) & (found <= windows.highs[part, None])
                    fits &= (labels == windows.labels[part, None]) == windows.same
                    fits &= row_ids != windows.ids[part, None]
                    open_ = fits.any(axis=1)
                    part, found, fits = part[open_], found[open_].astype(np.float64), fits[open_]
                    # Rows are in the order of their ids, so a place can decide ties of equal scores.
                    ranked = np.where(fits, found * len(points) - np.arange(len(points)), -np.inf)
                    top = np.argpartition(-ranked, min(k, len(points)) - 1, axis=1)[:, :k]
                    new = np.where(np.take_along_axis(fits, top, 1), np.take_along_axis(found, top, 1), -np.inf)
                    all_scores = np.concatenate([scores[part], new], axis=1)
                    all_ids = np.concatenate([ids[part], row_ids[top]], axis=1)
                    first = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
                    scores[part] = np.take_along_axis(all_scores, first, 1)
                    ids[part] = np.take_along_axis(all_ids, first, 1)
                    floors[part] = np.maximum(floors[part], scores[part, -1])
        window, place = np.nonzero(scores > -np.inf)
        columns = [windows.ids[window], windows.positives[window], ids[window, place], scores[window, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor_id", "positive_id", "id", "score"])

    return run


class CandidateBlocks:
    """Labelled points in the order of a Hilbert curve, with a zone map of their blocks."""

    def __init__(self, vectors: DataFrame, scale: int) -> None:
        """``vectors``: (id, label, vector). Components become floor(scale * x)."""
        spark = vectors.sparkSession
        self.rows, self.width, reach = measure(vectors)
        self.width = max(1, self.width)
        greatest = self.width * (reach * scale + 1) ** 2
        if greatest * (1 << BLOCK_BITS) >= 2**53:
            raise ValueError("the components are too large for exact scores")
        #: Products of whole numbers are exact in single precision up to 2**24.
        self.exact = np.float32 if greatest < 2**24 else np.float64
        kind = vectors.schema["label"].dataType.simpleString()
        keyed = vectors.mapInArrow(_keyed(self.width, reach or 1.0, scale), f"id long, label {kind}, point array<int>, place binary")
        files = max(spark.sparkContext.defaultParallelism, math.ceil(self.rows * self.width * 4 / FILE_BYTES))
        # A row that is repeated whole counts once; the range partitions already bring such rows together.
        ordered = keyed.repartitionByRange(files, "place", "id").dropDuplicates().sortWithinPartitions("place", "id")
        folder = new_work_dir(spark, "candidate-blocks")
        numbered = ordered.select(F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"), "id", "label", "point")
        numbered.write.parquet(folder)
        self.table = spark.read.schema(numbered.schema).parquet(folder)
        self.zones = stored(self.table.mapInArrow(_zones(self.width), "block long, lows array<int>, highs array<int>"))

    def first_in_windows(self, windows: Windows, k: int) -> DataFrame:
        """(anchor_id, positive_id, id, score, rank): each window's ``k`` rows of highest score, ties by smaller id."""
        reachable = self.zones.mapInArrow(_reachable_blocks(windows, self.width), "block long").distinct()
        blocks = [r.block for r in reachable.collect()]
        read = self.table.where(F.col("block").isin(blocks))
        best = read.mapInArrow(_best(windows, self.width, k), "anchor_id long, positive_id long, id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _passes(anchors: DataFrame) -> list[Column]:
    """Conditions that cut the anchors into parts of about PASS_ANCHORS neighbours on the curve."""
    parts = math.ceil(anchors.count() / PASS_ANCHORS)
    cuts = anchors.approxQuantile("block", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    edges = [-1, *sorted({int(c) for c in cuts}), 1 << 62]
    return [(F.col("block") > low) & (F.col("block") <= high) for low, high in zip(edges, edges[1:])] if parts else []


def mine_hard_negatives(
    table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components count as floor(scale * x); a score is the inner product with the anchor. An anchor's
    positives are its ``positives`` best rows of the same label. Each one's negatives are the best
    ``negatives`` rows of other labels whose scores are ``low`` to ``high`` per cent of the positive's.
    Equal scores are ordered by id. ``anchors`` is a condition on the id column.

    Rows without id or label, and those whose vector is null or holds a null or non-finite component,
    take no part. A shorter vector is continued with zeros. A row repeated whole counts once; of
    anchors that share an id, the one with the smallest label and vector counts. Positives of a score
    below 0 have no negatives, and an empty table gives an empty result. Components so large that
    scores could not be exact are an error.
    """
    vectors = usable_vectors(table, id_col, vector_col, label_col).dropna(subset=["label"])
    blocks = CandidateBlocks(vectors, scale)
    chosen = blocks.table.withColumnRenamed("id", id_col).where(anchors).groupBy(F.col(id_col).alias("id"))
    chosen = stored(chosen.agg(F.min(F.struct("label", "point", "block")).alias("row")).select("id", "row.*"))
    found = []
    for part in _passes(chosen):
        rows = chosen.where(part).orderBy("id").toArrow().combine_chunks()
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        points = matrix(rows["point"].combine_chunks(), blocks.width).astype(blocks.exact)
        everything = np.full(len(ids), np.inf)
        nearest = blocks.first_in_windows(Windows(ids, labels, points, ids, -everything, everything, same=True), positives)
        best = nearest.select("anchor_id", "id", "score").where("score >= 0").toArrow()
        owner, score = np.searchsorted(ids, best["anchor_id"].to_numpy()), best["score"].to_numpy()
        windows = Windows(ids[owner], labels[owner], points[owner], best["id"].to_numpy(),
                          -(-low * score // 100).astype(float), (high * score // 100).astype(float), same=False)
        scores = nearest.sparkSession.createDataFrame(best).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(blocks.first_in_windows(windows, negatives).join(scores, ["anchor_id", "positive_id"]))
    if not found:
        return table.sparkSession.createDataFrame([], RESULT)
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
