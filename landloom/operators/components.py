"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom import batches, runtime
from landloom.kernels.linking import label_components
from landloom.operators.joins import salted_join

# This many edges take 16 MB and about a second to process in a single task.
LINKS_IN_ONE_TASK = 1_000_000


def connected_components(edges: DataFrame, is_stored: bool = False) -> DataFrame:
    """Label each `node` in `edges` (a, b) with its `component`, the minimum reachable node id.

    The graph is contracted until its edge count fits in a single task. In each iteration, every
    node merges into the neighbour with the minimum hash (Lacki, Mirrokni and Wlodarczyk, 2018).
    This roughly halves the node count regardless of path length, and a high-degree node costs only
    a partial aggregate. Set `is_stored` to skip checkpointing already materialized edges.
    """
    edges = edges if is_stored else runtime.checkpoint(_canonicalize_edges(edges))
    mappings = []
    while edges.count() > LINKS_IN_ONE_TASK:
        mapping = runtime.checkpoint(
            edges.selectExpr("a AS node", "b")
            .union(edges.select("b", "a"))
            .selectExpr("node", "explode(array(node, b)) AS option")
            .groupBy("node")
            .agg(expr(f"min_by(option, xxhash64(option, {len(mappings)})) AS target"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            remapped = salted_join(edges, mapping.toDF(endpoint, "target"), [endpoint])
            edges = remapped.withColumn(endpoint, col("target")).drop("target")
        edges = runtime.checkpoint(_canonicalize_edges(edges))

    batches.ship_package(edges.sparkSession)
    labels = edges.coalesce(1).mapInArrow(
        _label_components, "node bigint, component bigint"
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        propagated = salted_join(
            mapping, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = runtime.checkpoint(
            propagated.selectExpr("node", "nvl(component, target) AS component")
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return salted_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "lowest AS component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_components(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in stream)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    component_ids = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
    yield pa.record_batch([nodes, component_ids], ["node", "component"])
