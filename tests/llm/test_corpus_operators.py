"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslake.llm import decontamination, language, language_model, licenses, merkle, packing, quality, token_groups, toxicity, warc
from newslake.session import new_work_dir

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "ze", "mo") for b in ("la", "ne", "si", "do", "pu", "ga")]
SCHEMA = "doc_id long, text string, id string"  # ``id`` clashes with the operators' own name


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose with exact and near copies, and null, empty, blank, one-word and long texts."""
    rows = [(i, prose(i, 60), None) for i in range(20)]
    rows += [(20, rows[3][1], "x"), (21, rows[3][1] + " extra", "y"), (22, rows[3][1] + " extra words", "z")]
    rows += [(23, None, None), (24, "", None), (25, " \n\t", None), (26, "one", None), (27, "ONE", None), (28, prose(99, 9000), None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(rows, size, threshold):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label, links = {i: i for i in sets}, Counter()
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if v == old else v for i, v in label.items()}
    return {(i, len(s), label[i], links[i]) for i, s in sets.items()}


@pytest.mark.parametrize("group", [512, 2])
def test_similarity_components_match_brute_force(spark, documents, monkeypatch, group):
    monkeypatch.setattr(token_groups, "GROUP_SETS", group)
    found = token_groups.similarity_components(documents, size=3, threshold=0.9).collect()
    expected = brute_components([(r.doc_id, r.text) for r in documents.collect()], 3, 0.9)
    assert {tuple(r) for r in found} == expected


def test_fingerprints_tell_equality_and_place_of_edits(spark):
    texts = [("a b. c d.\ne f. g h.", "a b. c d.\ne f. g x."), ("same", "same"), (None, ""), ("a", "b")]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, a string, b string")
    prints = rows.select("i", merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    found = prints.select(merkle.likeness(F.col("a"), F.col("b")), merkle.differing_sections(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in found] == [(0.75, [1]), (1.0, []), (1.0, []), (0.0, [0])]


def test_archives_are_read_back_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 4 << 20)
    monkeypatch.setattr(warc, "FRAME_BYTES", 1 << 18)
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(CAST(id AS STRING), 400000) AS html")
    folder = new_work_dir(spark, "test-warc")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    tasks = records.select("record_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.record_id for r in tasks) == list(range(40)) and len({r.task for r in tasks}) > 3


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    pages = [(1, "http://a.example/", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (2**60 + 1, "u", page)]
    folder = new_work_dir(spark, "test-warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2**60 + 1), 2: ("revisit", 2**60 + 1), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 2**60 + 1: ("response", None),
    }
    for i, _, html in pages:
        assert found[i].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert found[i].payload == (None if i < 3 else html or "")
    one = index.first()
    store, root = warc._open_folder(folder)
    with store.open_input_file(f"{root}/{one.bundle}") as source:
        assert warc.read_seek_table(source)[one.frame][:2] == (one.frame_start, one.frame_length)


def test_language_model_counts_and_normalisation(spark, documents):
    held = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in language_model.score_texts(documents, held).collect()}
    tokens = {r.doc_id: (r.text or "").lower().split() + [None] for r in documents.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total = sum(counts.values())
    for i, row in found.items():
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            i % 5 == 0, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_language_model_learns_its_weights_from_all_texts(spark, monkeypatch):
    # Half of the texts repeat one phrase and half are random, each kind in partitions of its own.
    rows = [(i, WORDS[i // 100] + " ba ko ri" * 20 if i < 400 else prose(i, 60), None) for i in range(800)]
    learned, learn = [], language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda cells, n: learned.append(cells[:, 3].sum()) or learn(cells, n))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), SCHEMA)
    scores = [{r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(False)).collect()} for _ in range(2)]
    assert learned == [sum(len(text.split()) + 1 for _, text, _ in rows)] * 2
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_interpolation_weights_favour_the_estimate_that_predicts():
    cells = np.array([[3, -4, -40, 100], [1, -160, -20, 100]])
    weights = language_model.learn_weights(cells, 1000)
    assert weights[3, 0] > 0.99 and weights[1, 1] > 0.9
    assert weights.sum(axis=1) == pytest.approx(1)


def test_toxicity_learns_the_marking_words(spark):
    # The marking word is invented for the test.
    rows = [(i, prose(i, 30) + (" grumblesnark" if i % 4 == 0 else ""), None) for i in range(400)] + [(401, None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(spark.createDataFrame(rows, SCHEMA), labels, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 401 and np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95


def test_quality_finds_made_up_junk(spark):
    junk = ["GRAB!! IT!! NOW!! " * 10, "word " * 60, "a### b%%% c$$$ d&&& " * 10]
    rows = [(i, prose(i, 80), None) for i in range(200)] + [(1000 + i, junk[i % 3], None) for i in range(45)] + [(2000, None, None)]
    found = {r.doc_id: r.keep for r in quality.quality_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] for i in range(200)) and not any(v for i, v in found.items() if i >= 1000)


def test_packing_places_every_id_once(spark, documents, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocabulary = {"[x]": 0, "[end]": 1, **{w: i + 2 for i, w in enumerate(WORDS)}}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[x]"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    found = packing.pack_documents(documents, str(tmp_path / "words.json")).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in documents.collect():
        ids = np.array([vocabulary.get(w, 0) for w in (row.text or "").lower().split()] + [1], "<u4")
        pieces = sorted(by_doc[row.doc_id], key=lambda r: r.start)
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces]
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS


def test_histogram_packs_hold_every_length():
    histogram = {2048: 3, 1500: 10, 548: 4, 500: 9, 1: 5000}
    placed = Counter()
    for lengths, packs in packing.pack_histogram(histogram):
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += packs
    assert placed == histogram


def test_license_expressions():
    assert licenses.parse_expression("MIT OR Apache-2.0 AND (BSD OR GPL-2.0 WITH Classpath) */") == [
        "MIT", "Apache-2.0", "BSD", "GPL-2.0", "Classpath", "with", "or", "and", "or"]
    assert licenses.parse_expression("MIT OR") is None and licenses.parse_expression("") is None
    postfix = licenses.parse_expression("GPL-3.0-only AND MIT")
    assert licenses.evaluate(postfix, {"gpl-3", "mit"}) and not licenses.evaluate(postfix, {"mit"})


def test_license_scan(spark):
    rows = [(1, "Under the MIT License, under the mit license!", None), (2, None, None), (3, "x SPDX-License-Identifier: ISC", None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(found[1])[1:7] == (8, 2, 0, 4, "mit", "mit")
    assert tuple(found[2])[1:8] == (0, 0, None, None, "", "", 0.0)
    assert (found[3].labels, found[3].permitted) == ("isc", False)


def test_languages_of_made_up_words(spark):
    # Two invented languages with syllables of their own.
    kinds = {"aa": ("ba", "lo", "mi"), "bb": ("zü", "rk", "vex")}
    draw = random.Random(5)
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "12 !", None), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[:120])
    assert [(found[i].lang_pred, found[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3


def test_languages_with_long_texts_only(spark):
    # Two invented languages; the second has no text of at most 200 characters.
    kinds = {"aa": ("ba", "lo", "mi"), "bb": ("zü", "rk", "vex")}
    draw = random.Random(6)
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(20 if k == "aa" else 80)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, F.lit(True), sample_chars=200).collect()}
    assert found == {i: k for i, _, k in rows}


def test_a_long_text_is_labelled_in_little_memory():
    text = "some words of a text " * 200_000
    batch = pa.RecordBatch.from_pydict({"id": [1], "lettered": [True], "text": [text]})
    label = language._predict(list("abcdefgh"), np.arange(2), np.zeros((2, 8), np.float32), np.eye(8))
    tracemalloc.start()
    try:
        assert sum(len(found) for found in label([batch])) == 1
        assert tracemalloc.get_traced_memory()[1] < 40 * len(text)
    finally:
        tracemalloc.stop()


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(3, 1, 2)), rng.normal(size=(2, 2))
    both, expected = language.forward_backward(scores, moves, np.ones((3, 1), bool))
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    weight = np.array([np.exp(sum(scores[t, 0, p[t]] for t in range(3)) + moves[p[0], p[1]] + moves[p[1], p[2]]) for p in paths])
    weight /= weight.sum()
    assert both[1, 0, 1] == pytest.approx(sum(w for w, p in zip(weight, paths) if p[1] == 1))
    assert expected[0, 1] == pytest.approx(sum(w * ((p[0], p[1]) == (0, 1)) + w * ((p[1], p[2]) == (0, 1)) for w, p in zip(weight, paths)))


def test_leaks_are_found_and_clean_text_is_not(spark, documents):
    item = prose(500, 30)
    words = item.split()
    rows = [(1, f"{prose(1, 40)} {item.upper()}. {prose(2, 40)}", None), (2, " ".join(words[:-1]) + " changed", None),
            (3, prose(3, 80), None), (4, " ".join(words[:12]), None), (5, None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, 7, 40), (2, 7, 0)}


@pytest.mark.parametrize("broadcast", [500, 0])
def test_leaks_with_inserted_and_removed_words(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ITEMS", broadcast)
    words = [f"w{i}" for i in range(50)]
    copies = {1: words[:25] + ["new", "words"] + words[25:], 2: words[:20] + words[22:], 3: words[:20] + ["new"] * 20 + words[20:]}
    rows = [(i, " ".join([prose(i, 40), *copy, prose(i + 10, 40)]), None) for i, copy in copies.items()]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {r.doc_id: (round(r.similarity, 6), r.start_word, r.n_words) for r in found} == {
        1: (round(42 / 52, 6), 40, 52), 2: (round(40 / 50, 6), 40, 48)}


def test_leaks_of_items_listed_twice(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words[:30] + ["new"] + words[31:]), None)], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(words)), (8, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {r.item_id: round(r.similarity, 6) for r in found} == {7: round(51 / 61, 6), 8: round(51 / 61, 6)}


def test_leaks_of_texts_that_share_an_item_id(spark):
    texts = [prose(600, 30), prose(601, 30)]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(0, text) for text in texts], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(0, 0, 1.0), (1, 0, 1.0)}


def test_leaks_of_cut_and_extended_copies(spark):
    """Nearly all copies at a similarity of just 0.8 are found, whether they lack words or hold more."""
    rng, items, rows = random.Random(3), [], []
    for i in range(120):
        size = rng.choice([60, 100, 200])
        words = [f"{w}{rng.randrange(40)}" for w in rng.choices(WORDS, k=size)]
        items.append((i, " ".join(words)))
        # Of n shingles, words added in the middle take 4 away, so n - 4 of n + added + 4 are shared.
        lost, added = int(0.2 * (size - 4)), int(0.25 * (size - 4)) - 9
        copy = [words[lost:], words[:-lost], words[: size // 2] + prose(i, added).split() + words[size // 2 :]][i % 3]
        rows.append((i, " ".join([prose(i + 1000, 90), *copy, prose(i + 2000, 90)]), None))
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    pairs = [(r.doc_id, r.item_id) for r in found.collect()]
    assert all(d == i for d, i in pairs)
    assert all(sum(d % 3 == kind for d, _ in pairs) >= 37 for kind in range(3)), Counter(d % 3 for d, _ in pairs)


def test_leaks_of_short_items_are_whole_texts(spark):
    rows = [(1, "Red fox!", None), (2, "the red fox runs", None), (3, "red", None), (4, "a red fox ran over the road", None)]
    benchmark = spark.createDataFrame([(7, "red fox"), (8, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0, 0, 2)]


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    never = F.lit(False)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        token_groups.similarity_components(empty),
        language_model.score_texts(empty, never),
        toxicity.toxicity_scores(empty, labels, never),
        quality.quality_scores(empty),
        licenses.scan_licenses(empty),
        language.identify_languages(empty.withColumn("lang", F.lit("en")), never),
        decontamination.find_leaks(empty, benchmark),
    ):
        assert result.count() == 0
