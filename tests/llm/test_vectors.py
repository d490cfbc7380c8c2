"""Vector operators against brute force, on small made-up vectors."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslake.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string"  # ``id`` clashes with the operators' own name


def made_up_vectors(n: int, width: int = 8):
    """Vectors with ties, repeated rows, a hot vector, and odd ones: null, empty, short, with nulls or NaN."""
    chance = random.Random(4)
    rows = [(i, [chance.choice((-0.5, -0.25, 0.1, 0.3, 0.75)) for _ in range(width)], chance.randrange(3), "x") for i in range(n)]
    rows += [(n + i, rows[0][1], 0, None) for i in range(n // 3)] + rows[:2]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [], [0.5] * (width - 2)]
    return rows + [(2 * n + i, vector, 1, None) for i, vector in enumerate(odd)] + [(3 * n, rows[1][1], None, None)]


def usable(rows, width: int = 8):
    """Distinct (id, label, vector) of the rows that count, vectors continued with zeros."""
    kept = {}
    for i, vector, label, _ in rows:
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            kept[i] = (label, [*np.array(vector, np.float32).astype(float).tolist(), *[0.0] * (width - len(vector))])
    return kept


def test_hilbert_keys_lead_through_neighbouring_cells():
    for sides, bits in ((2, 3), (3, 2)):
        cells = np.array(np.meshgrid(*[np.arange(1 << bits)] * sides)).reshape(sides, -1).T
        keys = [int.from_bytes(k.tobytes()) for k in hard_negatives.hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_negatives(rows, is_anchor, positives, negatives):
    kept = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, (label, vector) in usable(rows).items() if label is not None}
    found = set()
    for a in filter(is_anchor, kept):
        label, point = kept[a]
        scores = sorted((-sum(x * y for x, y in zip(point, other)), i) for i, (_, other) in kept.items() if i != a)
        for minus, positive in [s for s in scores if kept[s[1]][0] == label][:positives]:
            fits = [(i, -s) for s, i in scores if kept[i][0] != label and -30 * minus <= -100 * s <= -90 * minus]
            found |= {(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_bits, pass_anchors", [(12, 16_384), (3, 10)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block_bits, pass_anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", pass_anchors)
    rows = made_up_vectors(150)
    mined = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 3, 4)
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_negatives(rows, lambda i: i % 5 == 0, 3, 4)


def test_blocks_out_of_reach_are_not_read(spark):
    table = spark.createDataFrame([(i, 0, [1.0 if i < 8 else -1.0, i / 64]) for i in range(16)], "id long, label int, vector array<double>")
    blocks = hard_negatives.CandidateBlocks(table, 256)
    anchor = np.array([[256.0, 0.0]])
    window = hard_negatives.Windows(np.array([99]), np.array([1]), anchor, np.array([0]), np.array([1.0]), np.array([np.inf]), same=False)
    boxes = blocks.zones.toArrow()
    lows, highs = (np.array(boxes[c].to_pylist(), float) for c in ("lows", "highs"))
    assert window.reachable(lows, highs, window.lows)[0].tolist() == (highs[:, 0] > 0).tolist()
    assert {r.id for r in blocks.first_in_windows(window, 20).collect()} == set(range(8))


def test_no_vectors_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def brute_codes(rows, parts, entries, rounds, scale=1024):
    """Codes, errors and codebooks, by comparing every part with every entry."""
    kept = [(i, label, np.floor(scale * np.array(v)).astype(int).reshape(parts, -1)) for i, label, v in rows]
    books = [[list(map(int, point[p])) for _, _, point in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((int(x) - y) ** 2 for x, y in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, _, point in kept:
                members.setdefault(nearest(point[p], book)[0], []).append(point[p])
            for entry, near in members.items():
                book[entry] = [sum(map(int, column)) // len(near) for column in zip(*near)]
    found = [[nearest(part, book) for part, book in zip(point, books)] for _, _, point in kept]
    errors = [sum(d for _, d in row) for row in found]
    by_label = {}
    for (_, label, _), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted(
        (i, "".join(f"{e:02x}" for e, _ in row), error, by_label[label], hashlib.sha256(text.encode()).hexdigest())
        for (i, label, _), row, error in zip(kept, found, errors)
    )


@pytest.mark.parametrize("stretch", [1, 3000])
def test_codes_match_brute_force(spark, stretch):
    rows = [(i, v and [x and x * stretch for x in v], label, x) for i, v, label, x in made_up_vectors(90)]
    kept = [(i, label, *usable([(i, v, 0, x)]).values()) for i, v, label, x in rows if usable([(i, v, 0, x)])]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=16, rounds=3).collect()
    assert sorted(tuple(r) for r in found) == brute_codes([(i, label, v) for i, label, (_, v) in kept], 2, 16, 3)


def test_trie_walks_in_runs(monkeypatch):
    chance = np.random.default_rng(1)
    parts, entries = chance.integers(-3, 4, (500, 5)), chance.integers(-3, 4, (20, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for leaves in (7, 1024):
        monkeypatch.setattr(vector_codes, "RUN_LEAVES", leaves)
        index, distance = vector_codes.nearest_entries(parts, entries)
        assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_no_vectors_no_codes(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
