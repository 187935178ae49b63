"""Incremental connected components, updated as candidate pairs are verified.

Verifying a pair shuffles the contents of both endpoints, so it is the expensive step. Callers submit
a few likely pairs first. Most later candidates then fall within one component and need no
verification, which keeps the cost of a large near-duplicate cluster roughly linear.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from landloom import batches, runtime
from landloom.llm import pair_grid, storage
from landloom.llm.storage import Materializer
from landloom.operators.components import connected_components
from landloom.operators.joins import stored_lookup_join, with_endpoint_values

PairPredicate = Callable[[pa.Array, pa.Array], np.ndarray]


def ends(pairs: DataFrame) -> DataFrame:
    """Return one `node` row for each endpoint of every pair (a, b)."""
    return pairs.select(explode(array("a", "b")).alias("node"))


class Linkage:
    """Connected components of materialized (node, content) rows, linked by a pairwise predicate."""

    def __init__(
        self, contents: DataFrame, predicate: PairPredicate, keep: Materializer
    ) -> None:
        self._contents = contents
        self._are_linked = predicate
        self._keep = keep
        self._n_grouped = 0
        self._groups = contents.select("node", col("node").alias("component")).limit(0)

    def label(
        self, df: DataFrame, node_col: str = "node", name: str = "component"
    ) -> DataFrame:
        """Add each node's component id: the smallest node in its component, possibly itself."""
        components = self._groups.toDF(node_col, name)
        joined = stored_lookup_join(
            df, components, [node_col], "left", n_rows=self._n_grouped
        )
        return joined.withColumn(name, coalesce(name, node_col))

    def linked(self, df: DataFrame) -> DataFrame:
        """Like `label`, but drop the rows whose `node` has no link."""
        components = self._groups.toDF("node", "component")
        return stored_lookup_join(df, components, ["node"], n_rows=self._n_grouped)

    def confirm(self, candidates: DataFrame) -> None:
        """Verify the cross-component pairs (a, b), and merge the components of those that pass."""
        labelled = self.label(
            self.label(candidates.select("a", "b"), "a", "in_a"), "b", "in_b"
        )
        pairs = self._keep(labelled.filter("in_a != in_b"))
        if not (n_pairs := pairs.count()):
            return
        endpoints = runtime.with_join_hint(ends(pairs).distinct(), 2 * n_pairs)
        predicate = self._are_linked
        evaluated = batches.flat_map_rows(
            with_endpoint_values(
                pairs, self._contents.join(endpoints, "node", "left_semi"), n_pairs
            ),
            lambda left, right: [(np.arange(len(left)), predicate(left, right))],
            ["of_a", "of_b"],
            "is_link boolean",
            keep=["in_a", "in_b"],
        )
        self.link(evaluated.filter("is_link").select("in_a", "in_b"))

    def confirm_lists(self, adjacency: DataFrame, n_slices: int) -> None:
        """Like `confirm`, for materialized (node, partners) rows with possibly many partners."""
        with storage.scratch(adjacency.sparkSession, "cells") as keep:
            slices = pair_grid.verify_pairs(
                adjacency, self._contents, self._are_linked, n_slices, keep
            )
            self.link(reduce(DataFrame.union, map(keep, slices)))

    def link(self, verified_pairs: DataFrame) -> None:
        """Merge the components of the two nodes in each row."""
        edges = self._keep(verified_pairs.union(self._groups).toDF("a", "b"))
        self._groups = self._keep(connected_components(edges, is_stored=True))
        self._n_grouped = self._groups.count()
