"""Language identification in code-switched text by a linear-chain conditional random field.

Every word gets a language: affixes, letter trigrams and the word itself (the lexicon) speak for
each language, learned transitions for staying in one, and forward-backward gives each word's
probabilities. A text's language is the one that most of its words are expected to be in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.words import blocks, byte_classes, find_words, mix

UNKNOWN = "und"
#: Words are runs of ASCII letters and non-ASCII characters.
LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
SLOT_BITS = 18
#: Words of one chain; a longer text is labelled in several.
CHAIN_WORDS = 64
#: Chains labelled at once; their probabilities take far more room than the texts.
CHAINS = 2048


class WordFeatures:
    """The distinct words of some texts with their feature slots, and every word's number among them."""

    def __init__(self, texts: pa.Array) -> None:
        hashes, starts, ends, self.bounds, symbols = find_words(texts, LETTERS)
        known, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        starts, sizes = starts[first], ends[first] - starts[first]
        self.heads = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - self.heads, sizes)
        letters = np.concatenate((symbols[at].astype(np.uint64), np.zeros(2, np.uint64)))
        last = self.heads + sizes - 1
        before, after = np.roll(letters, 1)[:-2], letters[1:-1].copy()
        before[self.heads] = 0
        after[last] = 0
        self.trigrams = self._slot(before << np.uint64(16) | letters[:-2] << np.uint64(8) | after, 1)
        second = np.where(sizes > 1, letters[self.heads + 1], 0)
        third = np.where(sizes > 2, letters[np.minimum(self.heads + 2, len(letters) - 1)], 0)
        prefix = letters[self.heads] << np.uint64(16) | second << np.uint64(8) | third
        second = np.where(sizes > 1, letters[last - 1], 0)
        third = np.where(sizes > 2, letters[last - 2], 0)
        suffix = letters[last] << np.uint64(16) | second << np.uint64(8) | third
        self.whole = np.stack([self._slot(prefix, 2), self._slot(suffix, 3), self._slot(known, 4)])
        self.sizes = sizes

    @staticmethod
    def _slot(values: np.ndarray, kind: int) -> np.ndarray:
        return (mix(values * np.uint64(8) + np.uint64(kind)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Each distinct word's score for each language."""
        if not len(self.sizes):
            return np.zeros((0, weights.shape[1]))
        trigrams = np.add.reduceat(weights[self.trigrams], self.heads) / np.sqrt(self.sizes)[:, None]
        return trigrams + weights[self.whole].sum(axis=0)

    def slope(self, by_word: np.ndarray) -> np.ndarray:
        """The gradient of the weights, given that of the distinct words' scores."""
        slots = np.concatenate((self.trigrams, *self.whole))
        spread = np.repeat(by_word / np.sqrt(self.sizes)[:, None], self.sizes, axis=0)
        values = np.concatenate((spread, by_word, by_word, by_word))
        return np.stack([np.bincount(slots, v, 1 << SLOT_BITS) for v in values.T], axis=1)

    def chains(self) -> np.ndarray:
        """Word positions by chain and step, -1 past a chain's end; no chain crosses texts."""
        counts = np.diff(self.bounds)
        pieces = -(-counts // CHAIN_WORDS)
        text = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = (self.bounds[text] + piece * CHAIN_WORDS)[:, None] + np.arange(CHAIN_WORDS)
        return np.where(at < self.bounds[text + 1][:, None], at, -1)


def forward_backward(scores: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each step's label probabilities, and the expected number of each move.

    ``scores`` is [step, chain, label], ``moves`` the [from, to] scores and ``inside`` [step, chain],
    true up to each chain's end.
    """
    here = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(here), np.ones_like(here)
    for t in range(len(here)):
        ahead[t] = here[t] * (ahead[t - 1] @ step) if t else here[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(len(here) - 2, -1, -1):
        new = (here[t + 1] * back[t + 1]) @ step.T
        back[t] = np.where(inside[t + 1][:, None], new / new.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(1, len(here)):
        on = inside[t]
        left, right = ahead[t - 1][on], (here[t] * back[t])[on]
        total = ((left @ step) * right).sum(axis=1, keepdims=True)
        expected += step * ((left / total).T @ right)
    return both, expected


def fit(texts: pa.Array, labels: np.ndarray, kinds: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(feature weights, move scores) learned from texts whose words are taken to be in the text's language."""
    weights, moves = np.zeros((1 << SLOT_BITS, kinds)), np.zeros((kinds, kinds))
    words = WordFeatures(texts)
    if not len(words.word):
        return weights, moves
    at = words.chains().T
    inside = at >= 0
    truth = np.repeat(labels, np.diff(words.bounds))
    target = np.zeros((len(words.sizes), kinds))
    np.add.at(target, (words.word, truth), 1)
    stays = np.bincount(truth[at[1:][inside[1:]]], minlength=kinds)
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        scores = words.emissions(weights)[words.word[at]] * inside[:, :, None]
        both, expected = forward_backward(scores, moves, inside)
        flat = words.word[at[inside]]
        found = np.stack([np.bincount(flat, both[:, :, k][inside], len(words.sizes)) for k in range(kinds)], axis=1)
        slope = words.slope((target - found) / len(words.word)) - 1e-6 * weights
        squares += slope * slope
        weights += 0.3 * slope / np.sqrt(squares)
        slope = (np.diag(stays) - expected) / len(words.word) - 0.01 * moves
        move_squares += slope * slope
        moves += 0.1 * slope / np.sqrt(move_squares)
    return weights, moves


def _predict(names: list[str], used: np.ndarray, values: np.ndarray, moves: np.ndarray):
    def run(batches):
        weights = np.zeros((1 << SLOT_BITS, max(len(names), 1)))
        if len(names):
            weights[used] = values
        for batch in batches:
            for part in blocks(batch, "text"):
                words = WordFeatures(part.column("text"))
                total = np.zeros((len(part), max(len(names), 1)))
                if len(words.word) and names:
                    chains, scores = words.chains(), words.emissions(weights)
                    for first in range(0, len(chains), CHAINS):
                        at = chains[first : first + CHAINS].T
                        inside = at >= 0
                        both, _ = forward_backward(scores[words.word[at]] * inside[:, :, None], moves, inside)
                        text = np.searchsorted(words.bounds, at[0], "right") - 1
                        np.add.at(total, text, (both * inside[:, :, None]).sum(axis=0))
                share = total / np.maximum(total.sum(axis=1, keepdims=True), 1)
                found = np.array([*names, UNKNOWN], object)[np.where(total.any(axis=1), share.argmax(axis=1), len(names))]
                columns = [part.column("id"), part.column("lettered"), pa.array(found, pa.string()), pa.array(share.max(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lettered", "lang", "share"])

    return run


def identify_languages(
    documents: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 1500,
    sample_chars: int = 20_000,
) -> DataFrame:
    """One row a document: (id, lang_pred, score): the language of most words, and their expected share.

    The model learns from at most about ``sample_rows`` texts of at most ``sample_chars`` characters
    for which ``learn`` is true and the language is known, drawn evenly from all languages. Of a
    language that has only longer texts, their first ``sample_chars`` characters are learned. Whole
    texts are labelled.

    A text that is null or has no letter gets ``und`` and a score of 0, as does every text if there
    is nothing to learn from. Of equally likely languages the first in alphabetical order is taken.
    Rows that repeat give a row each; extra columns are ignored.
    """
    docs = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), learn.alias("learn")
    )
    known = docs.where("learn and lang is not null and text is not null")
    short = F.char_length("text") <= sample_chars
    found = known.groupBy("lang").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(short).alias("short"), F.count_if(short & F.col("text").rlike(r"\p{L}")).alias("lettered")
    ).collect()
    counts = {r["lang"]: r["short"] if r["lettered"] else r["all"] for r in found}
    known = known.where(short | F.col("lang").isin([r["lang"] for r in found if not r["lettered"]]))
    names = sorted(counts)
    texts, labels = pa.array([], pa.string()), np.zeros(0, np.int64)
    if names:
        share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample_rows / len(names) / counts[n]))])
        drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        rows = drawn.select(F.substring("text", 1, sample_chars).alias("text"), "lang").toArrow()
        texts = rows.column("text").combine_chunks()
        labels = np.array([names.index(v) for v in rows.column("lang").to_pylist()], np.int64)
    weights, moves = fit(texts, labels, max(len(names), 1))
    used = np.flatnonzero(weights.any(axis=1))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "text", lettered.alias("lettered")).mapInArrow(
        _predict(names, used, weights[used].astype(np.float32), moves), f"id {kind}, lettered boolean, lang string, share double"
    )
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.least("share", F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    found = identify_languages(spark.read.parquet(f"{folder}/documents.parquet"), fold != 1)
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")
