"""Spark session and test data fixtures. TEST_DATA_DIR points to the sample tables."""

import os
from contextlib import contextmanager

import pytest
from hypothesis import settings

from landloom.session import build_session
from landloom.sources.tables import SCHEMAS
from tests.support import made_up
from tests.support.brute_force import Expected

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


class LazyMapping(dict):
    """Computes each value on first access, so only tests using the sample data need its folder."""

    def __init__(self, factory):
        self._make = factory

    def __missing__(self, name):
        return self.setdefault(name, self._make(name))


@pytest.fixture(scope="session")
def data_folders(spark, tmp_path_factory):
    """Map each dataset to its folder: 'sample', 'odd' (synthetic edge cases) and 'empty'."""
    folders = LazyMapping(
        lambda _name: os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    )
    for name in ("odd", "empty"):
        folders[name] = str(tmp_path_factory.mktemp(name))
        for make_rows in made_up.TABLES:
            path = f"{folders[name]}/{make_rows.__name__}.parquet"
            made_up.write_rows(
                make_rows() if name == "odd" else [], make_rows.__name__, path
            )
    return folders


@pytest.fixture(scope="session")
def expected(data_folders):
    """Map each dataset to its brute-force reference results."""
    return LazyMapping(lambda name: Expected(data_folders[name]))


@pytest.fixture(scope="session")
def table(spark):
    """Build an input table from tuples, defaulting to its synthetic edge-case rows."""

    def make_df(name, rows=None):
        return spark.createDataFrame(
            getattr(made_up, name)() if rows is None else rows, SCHEMAS[name]
        )

    return make_df


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that patches `owner.name` to raise and expects that failure."""

    @contextmanager
    def inject_failure(owner, name):
        def raise_error(*args, **kwargs):
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(owner, name, raise_error)
            yield

    return inject_failure
