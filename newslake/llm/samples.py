"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_keys(keys: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of a table of (id, ...), chosen by the hash of the id; all if there are fewer."""
    total = keys.count()
    if total <= rows:
        return keys
    return keys.where(F.pmod(F.xxhash64(keys.columns[0]), F.lit(1 << 20)) < int((1 << 20) * rows / total))
