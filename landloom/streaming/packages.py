"""Streaming manifest updates for files arriving in the tile package folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landloom import runtime
from landloom.operators import manifest
from landloom.sources.store import Transaction, TableWrite
from landloom.streaming import sink


def track_manifest(
    listing: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `manifest` table, which holds the latest package for each title.

    Each batch upserts only the titles it contains.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        updates = runtime.checkpoint(
            manifest.get_latest_per_title(batch_df.selectExpr("*", "1L AS n_files"))
        )
        titles = updates.select("title")
        stored_manifest = txn.read_or_empty("manifest", updates)
        existing_items = stored_manifest.join(
            runtime.with_join_hint(titles), "title", "left_semi"
        )
        txn.write(
            manifest=TableWrite(
                manifest.get_latest_per_title(updates.unionByName(existing_items)),
                titles,
            )
        )

    return sink.start_store_sink(
        manifest.build_package_items(listing), folder, process_batch, interval
    )
