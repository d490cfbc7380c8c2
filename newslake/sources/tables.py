"""Reading the stage tables of a data folder, with declared column sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newslake.session import prepare


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _status(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(place) if store.exists(place) else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    return _status(spark, path) is not None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, none if there is no such folder."""
    if not exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(place)]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(place, True).close()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (column pruning and filters push down)."""
    return prepare(spark).read.parquet(table_path(root, name))


def read_optional_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as empty with ``schema``."""
    path = table_path(root, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder read as a file stream (new files arrive as micro-batches).

    The table may be a folder of part files or a single file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
