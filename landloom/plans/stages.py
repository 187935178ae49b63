"""Run long jobs as named, resumable stages, skipping completed stages on restart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from landloom.sources import store

log = logging.getLogger(__name__)

RunStage = Callable[[str, Callable[[str], object]], str]


@contextmanager
def resumable(spark: SparkSession, folder: str, identity: str) -> Iterator[RunStage]:
    """Yield `run_stage(name, build)`, which calls `build` with a new folder and returns its path.

    `identity` is a fingerprint of the input data and all settings. If the previous run in `folder`
    had the same fingerprint and was interrupted, the outputs of its completed stages are reused.
    After a successful run, the next run rebuilds every stage.
    """
    if store.Store(spark, folder).notes.get("unfinished") != identity:
        with store.replace(spark, folder) as txn:
            txn.notes["unfinished"] = identity

    def run_stage(name: str, build: Callable[[str], object]) -> str:
        with store.update(spark, folder) as txn:
            log.info(
                "stage %s: %s", name, "already done" if name in txn else "starting"
            )
            if name not in txn:
                build(txn.new_folder(name))
        return txn.path(name)

    yield run_stage
    with store.update(spark, folder) as txn:
        del txn.notes["unfinished"]
