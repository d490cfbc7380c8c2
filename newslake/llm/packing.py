"""Packing of tokenised documents into fixed-length training sequences.

Only the histogram of lengths is packed, so the plan costs the same for any corpus: lengths are
placed longest first, each into the emptiest kind of pack that has room, and the counts of packing
patterns are updated. Documents then find their places in the patterns by their rank among those of
equal length.
"""

from __future__ import annotations

import itertools
import os
import zlib
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newslake.llm.words import SPACED, blocks, find_words, text_bytes
from newslake.session import stored

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Pieces that are ranked together; more are ranked in several buckets.
BUCKET_PIECES = 100_000
_MARKS = np.zeros(256, bool)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
#: Byte-level tokenizers write a byte as a character: itself if it is printable in Latin-1, else one from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """A tokenizer that drops white space, run once for each distinct word and not for each text."""

    def __init__(self, path: str) -> None:
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.merges = self.tokenizer.model

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids, the same as from the whole text, and an end id."""
        hashes, starts, ends, bounds, symbols = find_words(texts, SPACED, marks=_MARKS)
        keys, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        raw = symbols.tobytes().replace(b"\xff", b"\0")
        other = []
        for i, start, end in zip(new, starts[first[new]].tolist(), ends[first[new]].tolist()):
            string = raw[start:end].decode()
            if string.isalpha() and string.islower() and (string.isascii() or is_normalized("NFC", string)):
                # Lower-case letters are one piece and stay as they are, so only the merges are left to do.
                written = string if string.isascii() else raw[start:end].decode("latin-1").translate(_BYTE_LETTERS)
                self.known[keys[i]] = [token.id for token in self.merges.tokenize(written)]
            else:
                other.append((keys[i], string))
        whole = self.tokenizer.encode_batch_fast([string for _, string in other], add_special_tokens=False)
        self.known.update((key, found.ids) for (key, _), found in zip(other, whole))
        lists = [self.known[key] for key in keys] + [[END_ID]]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(itertools.chain.from_iterable(lists), "<u4", sizes.sum())
        order = np.insert(word, bounds[1:], len(lists) - 1)
        counts, heads = sizes[order], (np.cumsum(sizes) - sizes)[order]
        ids = flat[np.arange(counts.sum()) + np.repeat(heads - np.cumsum(counts) + counts, counts)]
        cuts = np.cumsum(counts)[bounds[1:] + np.arange(len(texts))]
        rows = np.split(ids, cuts[:-1]) if len(texts) else []
        # Special tokens may only match in the text as it was written.
        data, offsets = text_bytes(texts)
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))) if len(data) else []
        for row in set((np.searchsorted(offsets, special, "right") - 1).tolist()):
            whole = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
            rows[row] = np.array([*whole, END_ID], "<u4")
        return rows


def _cut(path: str):
    """Texts to pieces of at most SEQUENCE_TOKENS ids."""

    def run(batches):
        tokenizer = WordTokenizer(path)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = tokenizer.encode(part.column("text"))
                found = [
                    (i, at, min(SEQUENCE_TOKENS, len(ids) - at), zlib.crc32(ids[at : at + SEQUENCE_TOKENS].tobytes()), len(ids))
                    for i, ids in enumerate(rows)
                    for at in range(0, len(ids), SEQUENCE_TOKENS)
                ]
                row, *columns = np.array(found, np.int64).T
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), *map(pa.array, columns)], names)

    return run


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, packs) of every packing pattern; all lengths of the histogram are placed.

    Lengths go longest first, each to the pattern with the most room left while it fits there.
    """
    by_room: dict[int, list] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room >= length:
                pattern, packs = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
                used = min(packs, left)
                if packs > used:
                    by_room.setdefault(room, []).append((pattern, packs - used))
            else:
                room, pattern, used = size, (), left
            by_room.setdefault(room - length, []).append(((*pattern, length), used))
            left -= used
    return [found for room in sorted(by_room) for found in by_room[room]]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset): where the pieces of each length and rank go."""
    slots, taken, sequence = [], {}, 0
    for lengths, packs in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            slots.append((length, rank, sequence, offset))
            taken[length] = rank + packs
            offset += length
        sequence += packs
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def _place(slots: np.ndarray):
    def run(batches):
        first = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            if not len(batch):
                continue
            rank = np.array(batch.column("rank"))
            slot = slots[np.searchsorted(first, np.array(batch.column("length")) << 48 | rank, "right") - 1]
            names = batch.schema.names[:-1]
            columns = [*(batch.column(n) for n in names), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3].copy())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document's ids are those of its whole text and an end id. Documents of more than
    ``SEQUENCE_TOKENS`` ids are cut after every so many; the pieces are packed into sequences of that
    length. ``ids_crc32`` is the CRC-32 of a piece's ids as little-endian 32-bit numbers.

    A null text is an empty one: a document of the end id alone. Repeated rows are packed each;
    an empty table gives an empty result; extra columns are ignored. ``tokenizer_path`` is read by
    the executors.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    pieces = stored(docs.mapInArrow(_cut(tokenizer_path), f"id {kind}, {PIECE_SCHEMA}"))
    buckets = pieces.count() // BUCKET_PIECES + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.lit(buckets)))
    # One row for each length and bucket at most.
    counts = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = {int(r["length"]): int(r["n"]) for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pattern_slots(pack_histogram(histogram))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "start")) - 1
    ranked = pieces.withColumn("within", within).join(earlier, ["length", "bucket"])
    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked.select(*names, (F.col("earlier") + F.col("within")).alias("rank")).mapInArrow(
        _place(slots), f"id {kind}, {PIECE_SCHEMA}, sequence_id long, offset long"
    )
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer defaults to the word-based one in the folder TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
