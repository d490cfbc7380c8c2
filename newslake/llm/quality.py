"""Text quality without hand-made labels: heuristic labellers, combined by their estimated accuracy.

Each heuristic calls a text good, bad or abstains. How right each one is follows from how they agree
over the whole corpus, by expectation-maximisation; the posterior labels then train a linear scorer
over hashed features, which also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.samples import sample_keys
from newslake.llm.words import SPACED, blocks, find_words, mix, text_bytes

#: Heuristics, each with the value up to which it calls a text good and that from which it calls it bad.
LABELLERS = {
    "upper_case_share": (0.25, 0.6),
    "symbol_share": (0.06, 0.12),
    "repeated_word_share": (0.12, 0.3),
    "repeated_neighbour_share": (0.03, 0.15),
    "marked_word_share": (0.25, 0.6),
    "common_word_share": (0.25, 0.5),
}
ABSTAIN, GOOD, BAD = 0, 1, 2
#: Texts with fewer words get no vote: shares of a few words say little.
LEAST_WORDS = 8
SLOT_BITS = 16
#: Values are cut into so many steps to be features.
STEPS = 20

_UPPER, _LETTER, _SYMBOL = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[65:91] = 1
_LETTER[65:91] = _LETTER[97:123] = 1
_LETTER[128:] = 1
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?-()"]] = 1


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's value for every labeller (columns as in LABELLERS), and its number of words."""
    data, offsets = text_bytes(texts)
    hashes, starts, ends, bounds, _ = find_words(texts, SPACED)
    words = np.diff(bounds)

    def share(values: np.ndarray, at: np.ndarray, whole: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return np.diff(total[at]) / np.maximum(whole, 1)

    row = np.repeat(np.arange(len(texts)), words)
    # 44 bits of a word's hash are plenty to tell the words of one text apart.
    ranked = np.sort((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.diff(ranked, prepend=ranked[:1] + np.uint64(1)))
    runs, home = np.diff(np.append(first, len(ranked))), (ranked[first] >> np.uint64(44)).astype(np.int64)
    commonest = np.zeros(len(texts), np.int64)
    np.maximum.at(commonest, home, runs)
    distinct = np.bincount(home, minlength=len(texts))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    letters = share(_LETTER[data], offsets, np.ones(len(texts)))
    marked = _SYMBOL[data[ends - 1]] if len(ends) else np.zeros(0, np.int64)
    # Long texts repeat words by nature: distinct words grow about as the root of the length.
    expected = np.minimum(words, 2.5 * np.maximum(words, 1) ** 0.75)
    values = [
        share(_UPPER[data], offsets, letters),
        share(_SYMBOL[data], offsets, np.diff(offsets)),
        np.clip(1 - distinct / np.maximum(expected, 1) - 0.35, 0, 1),
        share(same, bounds, words),
        share(marked, bounds, words),
        commonest / np.maximum(words, 1),
    ]
    return np.stack(values, axis=1), words


def votes(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Good, bad or abstain of each labeller for each text."""
    good, bad = np.array(list(LABELLERS.values())).T
    cast = np.where(values <= good, GOOD, np.where(values >= bad, BAD, ABSTAIN))
    return np.where(words[:, None] < LEAST_WORDS, ABSTAIN, cast)


def pattern_of(cast: np.ndarray) -> np.ndarray:
    """The votes of a text as one number, a base-3 digit a labeller."""
    return cast @ 3 ** np.arange(cast.shape[1])


def votes_of(pattern: np.ndarray) -> np.ndarray:
    return pattern[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def learn_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """(share of good texts, chance of each vote by [labeller, truth, vote]) from the counts of vote patterns.

    Labellers are taken as independent given the truth. The estimate starts from labellers that seldom
    call a good text bad but each see only some kinds of bad text, and stops when nothing changes by more than 1e-7; ``rounds`` bounds a slow approach.
    """
    cast = votes_of(patterns)
    good = 0.8
    chances = np.tile(np.array([[0.18, 0.8, 0.02], [0.2, 0.5, 0.3]]), (cast.shape[1], 1, 1))
    for _ in range(rounds):
        belief = posterior(patterns, good, chances)
        new = np.empty_like(chances)
        for vote in range(3):
            hit = (cast == vote) * counts[:, None]
            new[:, 0, vote] = belief @ hit + 0.1
            new[:, 1, vote] = (1 - belief) @ hit + 0.1
        new /= new.sum(axis=2, keepdims=True)
        moved = max(np.abs(new - chances).max(), abs(good - (good := float(np.clip(belief @ counts / counts.sum(), 0.01, 0.99)))))
        chances = new
        if moved < 1e-7:
            break
    return good, chances


def posterior(patterns: np.ndarray, good: float, chances: np.ndarray) -> np.ndarray:
    """Probability that a text with each vote pattern is good."""
    cast = votes_of(patterns)
    at = np.arange(cast.shape[1])
    odds = np.log(good / (1 - good)) + (np.log(chances[at, 0, cast]) - np.log(chances[at, 1, cast])).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def features(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Slots of each text's hashed features: every value's step, pairs of steps, and the length's octave."""
    steps = np.minimum(np.sqrt(np.clip(values, 0, 1)) * STEPS, STEPS - 1).astype(np.uint64)
    columns = [steps, np.log2(words + 1.0).astype(np.uint64)[:, None]]
    pairs = [steps[:, i] * np.uint64(STEPS) + steps[:, j] for i in range(steps.shape[1]) for j in range(i)]
    slots = np.concatenate([*columns, np.stack(pairs, axis=1)], axis=1)
    return (mix(slots + (np.arange(slots.shape[1], dtype=np.uint64) << np.uint64(32))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fit_scorer(slots: np.ndarray, targets: np.ndarray, passes: int = 300) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression on posterior labels, by AdaGrad on all rows."""
    weights, squares = np.zeros((1 << SLOT_BITS) + 1), np.full((1 << SLOT_BITS) + 1, 1e-8)
    if not len(slots):
        return weights
    for _ in range(passes):
        error = 1 / (1 + np.exp(-(weights[slots].sum(axis=1) + weights[-1]))) - targets
        slope = np.append(np.bincount(slots.ravel(), np.repeat(error, slots.shape[1]), 1 << SLOT_BITS), error.sum())
        slope = slope / len(slots) + 1e-5 * weights
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def _describe(batches):
    for batch in batches:
        for part in blocks(batch, "text"):
            values, words = measure(part.column("text"))
            slots = features(values, words)
            offsets = pa.array(np.arange(0, slots.size + 1, slots.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(words, pa.int64()),
                    pa.array(pattern_of(votes(values, words)), pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(slots.ravel(), pa.int32())),
                ],
                ["id", "n_words", "pattern", "slots"],
            )


def quality_scores(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5, sample_rows: int = 20_000
) -> DataFrame:
    """One row a document: (id, n_words, label_posterior, score, keep).

    ``label_posterior`` is the probability of a good text given the heuristics' votes, ``score`` the
    linear scorer's; ``keep`` is true if the score is at least ``least``. The labellers' accuracies
    come from all texts, the scorer's weights from about ``sample_rows`` of them.

    Texts of fewer than ``LEAST_WORDS`` words are judged by the scorer alone if they have words;
    null, empty and blank texts get a score of 0 and aren't kept. Rows that repeat give a row each;
    an empty table gives an empty result; extra columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = docs.mapInArrow(_describe, f"id {kind}, n_words long, pattern int, slots array<int>")
    # There are at most 3 ** len(LABELLERS) patterns.
    found = described.where("n_words > 0").groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if found.empty:
        found.loc[0] = (0, 1)
    patterns, counts = found["pattern"].to_numpy(np.int64), found["n"].to_numpy(float)
    good, chances = learn_accuracies(patterns, counts)
    taught = sample_keys(docs.where("id is not null").select("id"), sample_rows).distinct()
    rows = docs.join(F.broadcast(taught), "id").mapInArrow(_describe, described.schema).where(f"n_words >= {LEAST_WORDS}")
    rows = rows.select("pattern", "slots").toPandas()
    slots = np.array(rows["slots"].tolist(), np.int64)
    weights = fit_scorer(slots, posterior(rows["pattern"].to_numpy(np.int64), good, chances))
    used = np.flatnonzero(weights)
    sparse = weights[used]

    def score(batches):
        full = np.zeros((1 << SLOT_BITS) + 1)
        full[used] = sparse
        for batch in _describe(batches):
            at = np.array(batch.column("slots").flatten()).reshape(len(batch), -1)
            words = np.array(batch.column("n_words"))
            value = 1 / (1 + np.exp(-(full[at].sum(axis=1) + full[-1])))
            belief = posterior(np.array(batch.column("pattern"), np.int64), good, chances)
            columns = [batch.column("id"), batch.column("n_words"), pa.array(belief), pa.array(np.where(words > 0, value, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "label_posterior", "score"])

    scored = docs.mapInArrow(score, f"id {kind}, n_words long, label_posterior double, score double")
    return scored.withColumn("keep", (F.col("score") >= least) & (F.col("n_words") > 0)).withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"))
