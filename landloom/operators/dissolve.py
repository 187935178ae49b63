"""Dissolve adjacent features of the same class into groups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom import runtime
from landloom.functions import geometry
from landloom.functions.grids import explode_range
from landloom.model import Grid
from landloom.operators import components, joins, layer

_EDGE = ["label", "x1", "y1", "x2", "y2"]


@dataclass(frozen=True)
class Dissolved:
    """Dissolve result: `members` maps features to a group_id, and `outlines` holds boundary edges.

    Outlines are kept as a table of edges because a single group may span most of the layer.
    """

    members: DataFrame
    outlines: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per group with label, n_features, area in cells and n_outline_edges."""
        features = self.members.selectExpr("group_id", "label", "area")
        edges = self.outlines.selectExpr("group_id", "label", "double(NULL)")
        return (
            features.union(edges)
            .groupBy("group_id", "label")
            .agg(
                expr("count(area) AS n_features"),
                expr("sum(area) AS area"),
                expr("count_if(area IS NULL) AS n_outline_edges"),
            )
        )


def dissolve(features: DataFrame, grid: Grid) -> Dissolved:
    """Group features that have the same label and are connected by shared edges.

    A group's id is its minimum feature_id. Its outline is the edges that occur in it exactly once.
    """
    features = runtime.checkpoint(
        layer.deduplicate_features(features.select("feature_id", "label", "rings"))
    )
    feature_edges = _extract_edges(features)
    edges = runtime.checkpoint(
        feature_edges.groupBy(*_EDGE).agg(
            expr("count(*) AS n_uses"),
            expr("min(feature_id) AS a"),
            expr("max(feature_id) AS b"),
        )
    )
    # The min and max ids cover an edge shared by two features. If more share it, link each to the
    # minimum id only, so stacked features produce a star graph instead of all pairs.
    high_degree_edges = edges.filter("n_uses > 2").select(*_EDGE, "a")
    adjacency = edges.select("a", "b")
    if not high_degree_edges.isEmpty():
        star_pairs = joins.lookup_join(feature_edges, high_degree_edges, _EDGE, "inner")
        adjacency = adjacency.union(star_pairs.select("a", "feature_id"))
    groups = runtime.materialize_lookup(
        components.connected_components(adjacency).toDF("feature_id", "group_id")
    )

    def with_group_id(df: DataFrame) -> DataFrame:
        return df.join(groups, "feature_id", "left").withColumn(
            "group_id", expr("nvl(group_id, feature_id)")
        )

    members = with_group_id(
        features.select("feature_id", "label", geometry.area(grid).alias("area"))
    )
    outlines = with_group_id(
        edges.filter("n_uses = 1").withColumnRenamed("a", "feature_id")
    )
    return Dissolved(members, outlines.select("group_id", *_EDGE))


def _extract_edges(features: DataFrame) -> DataFrame:
    """Return one row per ring edge of nonzero length, with its endpoints ordered by (x, y)."""
    return (
        features.selectExpr("feature_id", "label", "inline(rings)")
        .withColumn("i", explode_range(1, "size(xs) - 1"))
        .filter("xs[i - 1] != xs[i] OR ys[i - 1] != ys[i]")
        .withColumn(
            "ascends",
            expr("int(xs[i - 1] < xs[i] OR xs[i - 1] = xs[i] AND ys[i - 1] < ys[i])"),
        )
        .selectExpr(
            "feature_id",
            "label",
            "xs[i - ascends] AS x1",
            "ys[i - ascends] AS y1",
            "xs[i - 1 + ascends] AS x2",
            "ys[i - 1 + ascends] AS y2",
        )
    )
