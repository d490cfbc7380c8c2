"""Stages of the corpus pipeline on rows that share a doc_id or have none; all texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "ze", "mo") for b in ("la", "ne", "si", "do", "pu", "ga")]


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=80))


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    """Runs a stage on rows of (doc_id, text) and returns those it keeps, sorted."""

    def run(function, rows):
        folder = tmp_path_factory.mktemp("corpus")
        docs = spark.createDataFrame([(i, text, "aa") for i, text in rows], "doc_id long, text string, lang string")
        docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
        benchmark = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        kept = function(spark, spark.read.parquet(f"{folder}/documents.parquet"), str(folder))
        assert kept.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    return run


def test_one_row_of_each_group_of_near_copies_is_kept(stage):
    rows = [(5, prose(5)), (5, prose(5)), (5, prose(5) + " more"), (9, prose(5)), (6, prose(6)), (6, prose(7)), (None, prose(8)), (None, prose(8))]
    kept = stage(corpus_pipeline.without_near_copies, rows)
    assert [i for i, _ in kept] == [5, 6, 6, None]
    assert {text for _, text in kept} >= {prose(6), prose(7), prose(8)}


def test_rows_are_judged_by_their_own_text(stage):
    clean = [(i, prose(100 + i)) for i in range(60)] + [(None, prose(99)), (7, prose(98))]
    assert stage(corpus_pipeline.known_language, clean + [(7, "12 !"), (None, "")]) == sorted(clean, key=str)
    assert stage(corpus_pipeline.good_quality, clean + [(7, ""), (None, None)]) == sorted(clean, key=str)
    assert stage(corpus_pipeline.without_benchmarks, clean + [(7, prose(1)), (None, prose(1))]) == sorted(clean, key=str)
