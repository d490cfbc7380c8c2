"""Bigram language model with deleted interpolation, scored where counts and texts meet.

A token's probability mixes the bigram, the unigram and the uniform estimate. The mixture weights
depend on how often the context was seen and are learned by expectation-maximisation on held-out
counts: a document's own counts are deleted before its tokens are predicted.

Texts are packed into blocks. A block asks for the counts of its distinct n-grams, sorted by hash,
in slices that go to the part of the hash range they fall in; there the blocks' counts are added up
and the totals go back in the order asked for, so no text and no n-gram string is ever shuffled
with a count.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.words import blocks, find_words, mix, text_bytes
from newslake.session import stored

#: Text bytes a part of the hash range answers for.
PART_BYTES = 12 << 20
#: The weights' classes: a context seen c times is in class ceil(log2(c + 1)).
CONTEXT_CLASSES = 40
#: Steps an octave, and the smallest power of two, to which probabilities are rounded for learning the weights.
STEPS, FLOOR = 4, 40
#: More than there are levels, so that levels can be the digits of a number.
LEVELS = 1 << 16
_END, _START = np.uint64(0x452821E638D01377), np.uint64(0xBE5466CF34E90C6C)


def pack_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())


def unpack_rows(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(data)).read_next_batch()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed by byte position, so that high bytes, which are mostly equal, take no room."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the differences between them, which are smaller."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data), dtype=np.uint64)


def _pack_blocks(batches):
    """Arrow batches of (id, held_out, text) to one row a block."""
    for batch in batches:
        for part in blocks(batch, "text"):
            packed = pack_rows(part)
            size = int(text_bytes(part.column("text"))[1][-1])
            yield pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex], "bytes": [size], "rows": [packed]})


class Grams:
    """A block's tokens, and its distinct unigrams and bigrams sorted by key.

    A unigram's key is odd, a bigram's and that of the text start are even.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        words, _, _, bounds, _ = find_words(batch.column("text"))
        docs = len(batch)
        self.ends = bounds[1:] + np.arange(1, docs + 1)
        self.firsts = np.concatenate(([0], self.ends[:-1]))
        token = np.empty(len(words) + docs, np.uint64)
        token[np.arange(len(words)) + np.repeat(np.arange(docs), np.diff(bounds))] = words
        token[self.ends - 1] = _END
        context = np.concatenate(([_START], token[:-1]))
        context[self.firsts] = _START
        one = np.uint64(1)
        self.unigram = token | one
        self.context = np.where(context == _START, _START, context | one)
        self.bigram = mix(context * np.uint64(0x9E3779B97F4A7C15) + token) & ~one
        self.doc = np.repeat(np.arange(docs), np.diff(np.concatenate(([0], self.ends))))
        self.learned = ~np.array(batch.column("held_out").fill_null(False).to_pylist(), bool)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys and their counts in the block's documents to learn from."""
        every = np.concatenate((self.unigram, self.bigram, np.full(len(self.ends), _START)))
        known = np.concatenate((self.learned[self.doc], self.learned[self.doc], self.learned))
        keys, at = np.unique(every, return_inverse=True)
        return keys, np.bincount(at, known, len(keys)).astype(np.int64)

    def own(self, grams: np.ndarray) -> np.ndarray:
        """How often each token's n-gram occurs in its own document."""
        _, at, counts = np.unique(mix(grams + mix(self.doc.astype(np.uint64))), return_inverse=True, return_counts=True)
        return counts[at]


def _ask(parts: int):
    """Blocks to slices of their keys, one for each part of the hash range that they touch."""

    def run(batches):
        for batch in batches:
            for name, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                keys, counts = Grams(unpack_rows(rows.as_py())).keys()
                home = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.append(np.flatnonzero(np.diff(home, prepend=home[:1] + np.uint64(1))), len(keys))
                spans = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": [name] * len(spans),
                        "part": [int(home[a]) for a, _ in spans],
                        "keys": [pack_keys(keys[a:b]) for a, b in spans],
                        "counts": [pack_numbers(counts[a:b]) for a, b in spans],
                    }
                )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """One part's slices to the totals of their keys; its first row also has the part's token and word counts."""
    slices = [unpack_keys(k.as_py()) for k in table.column("keys")]
    keys, at = np.unique(np.concatenate(slices), return_inverse=True)
    counts = np.concatenate([unpack_numbers(c.as_py()).astype(np.int64) for c in table.column("counts")])
    totals = np.bincount(at, counts, len(keys)).astype(np.int64)
    words = totals[(keys & np.uint64(1)) == 1]
    cuts = np.cumsum([len(s) for s in slices])[:-1]
    rest = [0] * (len(slices) - 1)
    return pa.table(
        {
            "block": table.column("block"),
            "part": table.column("part"),
            "totals": pa.array([pack_numbers(t) for t in np.split(totals[at], cuts)], pa.binary()),
            "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((words > 0).sum()), *rest], pa.int64()),
        }
    )


def _totals(grams: Grams, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's corpus counts of its bigram, its context and itself."""
    keys, _ = grams.keys()
    totals = np.concatenate([unpack_numbers(a["totals"]).astype(np.int64) for a in answers])
    return tuple(totals[np.searchsorted(keys, g)] for g in (grams.bigram, grams.context, grams.unigram))


def context_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(np.maximum(counts, 0) + 1.0)).astype(int), CONTEXT_CLASSES - 1)


def _held_out_counts(tokens: int):
    """Joined blocks to how many learned tokens have which context class and rounded estimates, own counts deleted."""

    def level(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        share = np.maximum(part, 0) / np.maximum(whole, 1)
        with np.errstate(divide="ignore"):
            found = np.maximum(np.round(np.log2(share) * STEPS), 1 - FLOOR * STEPS)
        return np.where(share > 0, found + FLOOR * STEPS, 0).astype(np.int64)

    def run(batches):
        for batch in batches:
            for rows, answers in zip(batch.column("rows"), batch.column("answers")):
                grams = Grams(unpack_rows(rows.as_py()))
                pair, before, single = _totals(grams, answers.as_py())
                before = before - np.where(grams.context == _START, 1, grams.own(grams.context))
                pair, single = pair - grams.own(grams.bigram), single - grams.own(grams.unigram)
                learned = grams.learned[grams.doc]
                pair, before, single = pair[learned], before[learned], single[learned]
                # Each cell as one number, which sorts far faster than columns of three; levels are raised above 0.
                seen = (context_class(before) * LEVELS + level(pair, before)) * LEVELS + level(single, tokens)
                cells, counts = np.unique(seen, return_counts=True)
                columns = {
                    "context": (cells // LEVELS**2).astype(np.int32),
                    "pair": (cells // LEVELS % LEVELS - FLOOR * STEPS).astype(np.int32),
                    "single": (cells % LEVELS - FLOOR * STEPS).astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict({**columns, "n": counts.astype(np.int64)})

    return run


def learn_weights(cells: np.ndarray, distinct: int, rounds: int = 200) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimates by context class.

    ``cells`` has rows of (context class, bigram level, unigram level, tokens). Weights start even
    and are re-estimated until none changes by more than 1e-6; ``rounds`` bounds a slow approach. A
    class without tokens takes the weights of the next lower one.
    """
    weights = np.full((CONTEXT_CLASSES, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)
    seen = np.zeros(CONTEXT_CLASSES, bool)
    if len(cells):
        context, n = cells[:, 0].astype(int), cells[:, 3].astype(float)
        estimates = np.stack(
            [np.where(cells[:, i] > -FLOOR * STEPS, 2.0 ** (cells[:, i] / STEPS), 0) for i in (1, 2)]
            + [np.full(len(cells), 1 / (distinct + 1))],
            axis=1,
        )
        seen[context] = True
        for _ in range(rounds):
            shares = weights[context] * estimates
            shares *= (n / shares.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(context, shares[:, i], CONTEXT_CLASSES) for i in range(3)], axis=1)
            new = np.where(seen[:, None], sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-300), weights)
            done = np.abs(new - weights).max() < 1e-6
            weights = new
            if done:
                break
    for i in range(1, CONTEXT_CLASSES):
        if not seen[i]:
            weights[i] = weights[i - 1]
    # An unseen word keeps some probability in every class, and an unseen context tells nothing about the next word.
    weights = weights * (1 - 1e-6) + np.array([0, 0, 1e-6])
    weights[0] = np.array([0, *weights[0][1:]]) / weights[0][1:].sum()
    return weights


def _score(tokens: int, distinct: int, weights: np.ndarray):
    """Joined blocks to a row a document."""

    def run(batches):
        for batch in batches:
            for rows, answers in zip(batch.column("rows"), batch.column("answers")):
                docs = unpack_rows(rows.as_py())
                grams = Grams(docs)
                pair, before, single = _totals(grams, answers.as_py())
                base = np.log10((single + 0.1) / (tokens + 0.1 * (distinct + 1)))
                mixed = weights[context_class(before)]
                share = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * single / max(tokens, 1) + mixed[:, 2] / (distinct + 1)
                sums = [np.add.reduceat(v, grams.firsts) for v in (base, np.log10(share), (single > 0).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.column("id"),
                        pa.array(~grams.learned),
                        pa.array(grams.ends - grams.firsts, pa.int64()),
                        pa.array(sums[2]),
                        pa.array(np.full(len(docs), tokens, np.int64)),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                    ],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model of the texts for which ``held_out`` is not true.

    One row a document: (id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens
    are the words with A-Z lower-cased and one end of text; ``score`` is the model's log10
    probability of the text, and ``base_score`` that of unigram counts with 0.1 added to each.

    A null text is an empty one: its only token is the end. Rows that repeat count each time; a null
    ``held_out`` is false; an empty table gives an empty result; extra columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    packed = stored(docs.mapInArrow(_pack_blocks, "block string, bytes long, rows binary"))
    parts = int((packed.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES) + 1
    asked = packed.select("block", "rows").mapInArrow(_ask(parts), "block string, part long, keys binary, counts binary")
    told = stored(
        asked.groupBy("part").applyInArrow(_answer, "block string, part long, totals binary, tokens long, distinct long")
    )
    tokens, distinct = (int(v or 0) for v in told.agg(F.sum("tokens"), F.sum("distinct")).first())
    answers = told.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    cells = (
        packed.join(answers.hint("shuffle_hash"), "block")
        .select("rows", "answers")
        .mapInArrow(_held_out_counts(tokens), "context int, pair int, single int, n long")
        .groupBy("context", "pair", "single")
        .agg(F.sum("n").alias("n"))
    )
    weights = learn_weights(stored(cells).toPandas().to_numpy(), distinct)
    kind = docs.schema["id"].dataType.simpleString()
    scored = packed.join(answers.hint("shuffle_hash"), "block").select("rows", "answers").mapInArrow(
        _score(tokens, distinct, weights),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
