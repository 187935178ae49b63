"""Streaming sink that updates an output folder with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landloom import batches, runtime
from landloom.sources import store
from landloom.sources.store import Transaction

_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_store_sink(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a transaction on `folder`.

    The batch ID is committed together with the tables. When Spark replays the last batch after a
    restart, the ID shows whether it was already applied. With an `interval`, such as '1 minute',
    the query keeps running; otherwise it processes the available data and stops.
    """
    spark = stream.sparkSession
    batches.ship_package(spark)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.update(spark, folder) as txn:
            last_batch_id = txn.notes.get("batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{folder} holds batch {last_batch_id}, but its progress was reset"
                )
            if batch_id == last_batch_id:
                # Consume the replayed batch so that upstream stateful operators commit their state.
                batch_df.write.format("noop").mode("append").save()
            else:
                txn.notes["batch"] = batch_id
                process_batch(batch_df, txn)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(spark):
        return writer.trigger(**trigger).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store provider and shuffle partitions, unless already configured.

    RocksDB keeps state on disk, so it can exceed the heap size. A query copies the session config
    when it starts, so the defaults are only needed until then.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
        "spark.sql.shuffle.partitions": runtime.get_num_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
