import time
from pathlib import Path

from pyspark.sql import functions as F

from newslake.functions.urls import remove_dot_segments
from newslake.operators.components import connected_components
from newslake.session import new_work_dir, stored
from newslake.sources.tables import exists, stream_table


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(131)] + [(500, 501), (501, 500), (700, 700), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(132), 0), 500: 500, 501: 500, 700: 700}


def test_parent_segments_of_any_depth(spark):
    cases = {
        "https://h.example/x/a/b/c/d/e/f/../../../../../../z": "https://h.example/x/z",
        "https://h.example/a/../../b?q=1": "https://h.example/b?q=1",
        "https://h.example/a/./b/..": "https://h.example/a/",
        "https://h.example/a/././b/./.": "https://h.example/a/b/",
        "https://h.example/a/././../b": "https://h.example/b",
    }
    rows = spark.createDataFrame([(u,) for u in cases], "u string")
    assert {r.u: r.v for r in rows.select("u", remove_dot_segments(F.col("u")).alias("v")).collect()} == cases


def test_a_table_in_several_part_files_is_streamed_whole(spark):
    root = new_work_dir(spark, "parts")
    spark.range(100).repartition(5).write.parquet(f"{root}/numbers.parquet")
    assert exists(spark, root) and not exists(spark, f"{root}/nothing")
    query = stream_table(spark, root, "numbers").writeStream.format("memory").queryName("numbers").trigger(availableNow=True)
    query.start().awaitTermination()
    assert spark.table("numbers").count() == 100


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {str(f) for d in folders for f in Path(d).rglob("shuffle_*.data")}

    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before and rows.count() == 1000
