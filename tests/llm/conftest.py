"""Shared fixtures for tests on small document tables."""

import os

import pytest
from pyspark.sql.functions import lit

from landloom import runtime
from landloom.operators import joins

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rest block id ids key line kept verdict n_words length start a b count x.y".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""

    def make_df(rows, partitions=3):
        df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
            partitions
        )
        return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))

    return make_df


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def at_scale(monkeypatch):
    """Force large-corpus plans: disable broadcasts and lower the hot-key threshold to 100 rows."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
