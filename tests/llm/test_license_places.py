"""Places of licence phrases against a plain search for their words, on made-up texts."""

import random
import re
import time

from newslake.llm import licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain_places(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))]
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(found)


def test_places_match_a_plain_search(spark):
    chance, pieces = random.Random(5), ["Under the", "MIT", "license", "under the MIT license", "Apache-License, version 2", "cc-by-nc", "cc by", "nc", "é", "2", "\n", "\x00", "--"]
    texts = [" ".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(rows).collect():
        n_words, found = plain_places(texts[row.doc_id])
        places = [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, len(found), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))


def test_time_grows_with_the_text():
    phrases, took = licenses.phrase_automaton(), []
    for n in (5_000, 80_000):
        started = time.perf_counter()
        assert licenses.scan_text(b"under the mit license " * n, phrases, set())[1] == n
        took.append(time.perf_counter() - started)
    assert took[1] < 80 * took[0]
