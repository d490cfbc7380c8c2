"""Word hashes of whole Arrow text columns, computed with array operations.

A text is never copied into Python strings here: words are found in the column's UTF-8 bytes and
each gets a 64-bit hash. Long columns are worked through in segments cut between words, so
temporary arrays stay small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 17
BLOCK_BYTES = 4 << 20
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C16 | 3


def byte_classes(separators: bytes) -> np.ndarray:
    """Byte to lower-cased byte (A-Z only), with 0 for every separator.

    A NUL character that isn't a separator becomes 255, a byte that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))

_PLAIN = ALPHANUMERIC > 0
_PLAIN[128:] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit of the output."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting: far faster on long arrays than a hash table."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return ordered[first]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its row offsets into them; a null row is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text is a run."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest segment so far."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)
        rng = np.random.default_rng(20260101)
        self.values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = max(length, SEGMENT_BYTES + 1)
            self.up = np.full(size, _STEP, np.uint64)
            self.down = np.full(size, pow(_STEP, -1, 1 << 64) & _MASK, np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


def _segment_end(symbols: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """End of the segment from ``start``: a row start or separator, never inside a word."""
    end = start + SEGMENT_BYTES
    if end >= len(symbols):
        return len(symbols)
    row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if row > start:
        return row
    gaps = np.flatnonzero(symbols[start:end] == 0)
    if len(gaps) and gaps[-1]:
        return start + int(gaps[-1])
    following = int(offsets[np.searchsorted(offsets, end, "right")])
    gaps = np.flatnonzero(symbols[end:following] == 0)
    return end + int(gaps[0]) if len(gaps) else following


def find_words(texts: pa.Array, classes: np.ndarray = SPACED, powers: _Powers | None = None, marks: np.ndarray | None = None):
    """Hashes of all words of a text column, where each word lies, and each row's first word.

    With ``marks``, true for some bytes, a word also ends where such a byte follows an ASCII letter or digit.

    Returns ``(hashes, starts, ends, bounds, symbols)``: word ``i`` is ``symbols[starts[i]:ends[i]]``
    and row ``r`` has the words ``bounds[r]`` to ``bounds[r + 1]``.
    """
    powers = powers or _Powers()
    data, offsets = text_bytes(texts)
    symbols = classes[data]
    found, begins, finishes = [], [], []
    at = 0
    while at < len(symbols):
        to = _segment_end(symbols, offsets, at)
        part = symbols[at:to]
        inside = part != 0
        first = np.zeros(len(part) + 1, bool)
        first[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at] = True
        if marks is not None:
            first[1:-1] |= _PLAIN[part[:-1]] & marks[part[1:]]
        before = np.concatenate(([False], inside[:-1]))
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        after = np.concatenate((inside[1:], [False]))
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        up, down = powers.upto(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(powers.values[part] * up[: len(part)], out=total[1:])
        found.append(mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
        begins.append(starts + at)
        finishes.append(ends + at)
        at = to
    empty = np.zeros(0, np.int64)
    starts = np.concatenate(begins) if begins else empty
    ends = np.concatenate(finishes) if finishes else empty
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return hashes, starts, ends, np.searchsorted(starts, offsets), symbols


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``n`` words ``gap`` apart, and the rows' bounds among them."""
    span = (n - 1) * gap
    counts = np.maximum(np.diff(bounds) - span, 0)
    out = np.concatenate(([0], np.cumsum(counts)))
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    value = np.full(len(at), n + 16 * gap, np.uint64)
    for i in range(n):
        value = value * np.uint64(0xD6E8FEB86659FD93) + hashes[at + i * gap]
    return mix(value), out


def run_mappers(make):
    """Turn ``make() -> (batch -> iterable of batches)`` into a function for ``mapInArrow``."""

    def run(batches):
        work = make()
        for batch in batches:
            yield from work(batch)

    return run
