"""Materialize intermediate results as Parquet on shared storage, so they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from landloom import runtime

Materializer = Callable[[DataFrame], DataFrame]

# Small row groups limit writer memory and let several tasks read one file.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a new table. The files are kept because the result reads from them."""
    return _write_and_reload(df, runtime.get_unique_work_dir(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a temporary directory, deleted on exit."""
    temp_dir = runtime.get_unique_work_dir(spark, purpose)
    table_ids = itertools.count()
    try:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
