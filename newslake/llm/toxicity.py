"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.samples import sample_keys
from newslake.llm.words import ALPHANUMERIC, blocks, distinct, find_words, ngrams

#: Features are hashed to 2 ** SLOT_BITS weights.
SLOT_BITS = 20


def text_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct feature slots (words, word pairs, pairs that skip a word), and the rows' bounds."""
    hashes, _, _, bounds, _ = find_words(texts, ALPHANUMERIC)
    kinds = [ngrams(hashes, bounds, 1), ngrams(hashes, bounds, 2), ngrams(hashes, bounds, 2, gap=2)]
    rows = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(b)) for _, b in kinds])
    slots = np.concatenate([h >> np.uint64(64 - SLOT_BITS) for h, _ in kinds]).astype(np.int64)
    both = distinct(rows << SLOT_BITS | slots)
    return both & ((1 << SLOT_BITS) - 1), np.searchsorted(both, np.arange(len(texts) + 1) << SLOT_BITS)


class FtrlModel:
    """Logistic regression whose weights have their own learning rates and are zero until a feature proves useful."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, sparsity: float = 1.0, decay: float = 0.01) -> None:
        self.rate, self.smooth, self.sparsity, self.decay = rate, smooth, sparsity, decay
        self.pull, self.squares = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        step = (self.smooth + np.sqrt(self.squares[at])) / self.rate + self.decay
        return np.where(np.abs(pull) <= self.sparsity, 0.0, (np.sign(pull) * self.sparsity - pull) / step)

    def learn(self, slots: np.ndarray, label: int) -> None:
        at = np.append(slots, 1 << SLOT_BITS)  # the last weight is the bias
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[at]
        self.pull[at] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = squares + error * error


def fit(rows: list[tuple[np.ndarray, int]], passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The (slots, weights) that aren't zero, learned from (slots, label) rows in a fixed mixed order.

    Chance pulls on a useless feature grow as the root of the rows, and so does the sparsity term.
    """
    model, rng = FtrlModel(sparsity=max(1.0, len(rows) ** 0.5 / 6)), np.random.default_rng(11)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            model.learn(*rows[i])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    return kept, weights[kept].astype(np.float32)


def _slots(batches):
    for batch in batches:
        for part in blocks(batch, "text"):
            slots, bounds = text_slots(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists], ["id", "label", "slots"])


def _score(kept: np.ndarray, values: np.ndarray):
    def run(batches):
        weights = np.zeros((1 << SLOT_BITS) + 1)
        weights[kept] = values
        for batch in batches:
            for part in blocks(batch, "text"):
                slots, bounds = text_slots(part.column("text"))
                total = np.concatenate(([0.0], np.cumsum(weights[slots])))
                margin = np.diff(total[bounds]) + weights[-1]
                score = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), pa.array(score)], ["id", "held_out", "score"])

    return run


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 12_000,
) -> DataFrame:
    """One row a document: (id, held_out, score, predicted); a score of 0.5 or more predicts toxic text.

    The model learns from about ``sample_rows`` labelled documents (all if there are fewer) for which
    ``held_out``, an expression over the id, is not true; all whole texts are scored. Null and empty
    texts get the score of a text without features. Null labels are ignored; of several labels of
    one id the highest counts; without any label every score is 0.5. Extra columns are ignored.
    """
    docs = documents.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    known = labels.where(~F.coalesce(held_out, F.lit(False)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    # The sample's size is bounded, so it may be broadcast.
    sample = docs.join(F.broadcast(sample_keys(known, sample_rows)), "id").select("id", "label", "text")
    kind = docs.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(_slots, f"id {kind}, label int, slots array<int>").select("label", "slots").toArrow()
    lists, marks = rows.column("slots").combine_chunks(), rows.column("label").to_pylist()
    model = fit([(lists[i].values.to_numpy(), mark) for i, mark in enumerate(marks)])
    scored = docs.mapInArrow(_score(*model), f"id {kind}, held_out boolean, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labels."""
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]
    return toxicity_scores(*tables, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
