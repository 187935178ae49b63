"""Multipolygon construction from flat lists of rings.

A multipolygon is stored in the `polygons` column as a list of polygons, each a shell followed by
its holes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size, when

from landloom import batches
from landloom.functions import geometry
from landloom.kernels import nesting
from landloom.operators import layer


def build_solid_polygons(df: DataFrame) -> DataFrame:
    """Deduplicate valid features and build `polygons`, treating each ring as a separate polygon."""
    features = layer.deduplicate_features(
        layer.filter_valid_geometries(df).drop("geom")
    )
    return features.withColumn(
        "polygons", expr("transform(rings, r -> array(r))")
    ).drop("rings")


def build_polygons_with_holes(df: DataFrame) -> DataFrame:
    """Deduplicate valid features and build `polygons`, assigning holes to their shells.

    A counter-clockwise ring is a hole of the smallest clockwise ring that contains its first
    point, or a shell if there is none. `ring_numbers` has the same shape as `polygons` and holds
    each ring's original position. Only the rings of multi-ring features are sent to Python.
    """
    valid_df = layer.with_rings(df, keep_stored=True).filter("rings IS NOT NULL")
    indexed_df = valid_df.withColumn("positions", geometry.valid_ring_indices("stored"))
    features = layer.deduplicate_features(indexed_df.drop("geom", "stored"))

    layout_udf = batches.map_column(
        df.sparkSession, nesting.polygon_layout, "array<array<int>>"
    )
    multi_ring_layout = layout_udf(expr("if(size(rings) > 1, rings, array())"))
    layout = when(size("rings") > 1, multi_ring_layout).otherwise(
        expr("array(array(0))")
    )
    return features.withColumn("layout", layout).selectExpr(
        "* EXCEPT (rings, positions, layout)",
        "transform(layout, polygon -> transform(polygon, i -> rings[i])) AS polygons",
        "transform(layout, polygon -> transform(polygon, i -> positions[i])) AS ring_numbers",
    )


def each_ring(multipolygons: DataFrame) -> DataFrame:
    """Explode to one row per ring: ring_no, is_hole, shell_ring_no and a single-element `rings`."""
    return (
        multipolygons.selectExpr(
            "feature_id",
            "inline(arrays_zip(polygons, ring_numbers)) AS (polygon, numbers)",
        )
        .selectExpr("feature_id", "numbers", "posexplode(polygon) AS (place, ring)")
        .selectExpr(
            "feature_id",
            "numbers[place] AS ring_no",
            "place > 0 AS is_hole",
            "numbers[0] AS shell_ring_no",
            "array(ring) AS rings",
        )
    )
