"""From raw documents to packed training sequences, a stage at a time.

Every stage takes (spark, docs, sf_dir) and returns what it keeps; its result is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of
``documents``.

Stages judge rows, not ids: documents may share a doc_id or have none. ``docs`` must come straight
from files, since a row is known by its file and its place there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.decontamination import find_leaks
from newslake.llm.language import UNKNOWN, identify_languages
from newslake.llm.packing import pack_documents
from newslake.llm.quality import quality_scores
from newslake.llm.token_groups import similarity_components
from newslake.session import new_work_dir


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, a 64-bit hash of the row's file and its place there, the same whenever the row is read."""
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are mostly in one of the corpus's languages."""
    rows = with_row_key(docs)
    found = identify_languages(rows, F.lit(True), id_col="row_key")
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier takes for good."""
    rows = with_row_key(docs)
    kept = quality_scores(rows, id_col="row_key").where("keep").select("row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, that with the smallest doc_id, of each group of near copies; a null doc_id comes last."""
    rows = with_row_key(docs)
    groups = similarity_components(rows, id_col="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    firsts = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return rows.join(firsts, "row_key", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a near copy of a benchmark item."""
    rows = with_row_key(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row_key")
    return rows.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
