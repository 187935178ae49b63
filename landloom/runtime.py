"""Spark runtime helpers for shared storage, checkpointing, partitioning and concurrency."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, isnull, xxhash64

# Assumes narrow rows, for which this limit is tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every node can reach, from `spark.checkpoint.dir`.

    Only a session on a single machine may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="landloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_unique_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session. Other threads using it are affected too."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fingerprint(rows: DataFrame, *settings: object) -> str:
    """Return a short hash of `rows` and `settings`, independent of row order and file layout."""
    row_hash = xxhash64("*", *map(isnull, rows.columns))
    count_and_checksum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(repr((*count_and_checksum, *settings)).encode()).hexdigest()[
        :20
    ]


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage.

    Uses the configured number of shuffle partitions, with a minimum of one per core.
    """
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = aqe_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` before a stage that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution would otherwise coalesce
    partitions based on the small input size.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *keys)


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a join hint to a narrow, materialized table: broadcast if small, otherwise sort-merge.

    Counts the rows unless `n_rows` is given. An empty table gets `limit(0)` so that the optimizer
    eliminates the join.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows == 0:
        return df.limit(0)
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a join hint based on its row count."""
    return with_join_hint(checkpoint(df))


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Raise if any fails."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
