import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

import newslake.session as session
from newslake.operators.silver import SILVER_COLUMNS, SILVER_SCHEMA


@pytest.fixture(scope="session")
def spark():
    s = session.build_session(master="local[4]", shuffle_partitions=4, app="newslake-tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def silver_table(spark):
    """Makes silver articles of dicts; columns not named are null, lists empty."""
    lists = {c: [] for c in SILVER_COLUMNS if c == "tags" or c == "missing_fields" or c.endswith("_mentioned")}

    def make(*rows):
        return spark.createDataFrame([tuple({**lists, **row}.get(c) for c in SILVER_COLUMNS) for row in rows], SILVER_SCHEMA)

    return make
