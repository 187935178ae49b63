"""Operators for shapefile shard records, which have the columns path, record_no, code and geom."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from landloom import runtime
from landloom.functions import aggregates, geometry
from landloom.functions.geometry import BOX
from landloom.operators import layer, ordering

_FIELD_VALUE_SCHEMA = """struct<field_name: string, field_type: string, n_points: int,
    text_value: string, number_value: double>"""


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return records with a missing label or invalid geometry, each with a rejection `reason`."""
    return get_rejected_records(layer.with_rings(layer.with_label(records, "code")))


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their `reason`. The input must already have `label` and `rings`."""
    reasons = parsed.selectExpr(
        "path", "record_no", "code", f"{layer.REJECTION_REASON} AS reason"
    )
    return reasons.filter("reason IS NOT NULL")


def with_serial_id(records: DataFrame, shard_sizes: DataFrame) -> DataFrame:
    """Add a sequential `feature_id` starting at 1, ordered by path and record_no.

    `shard_sizes` provides n_records per path, so only the shards need to be sorted.
    """
    sizes = shard_sizes.select("path", "n_records").filter("n_records > 0")
    offsets = ordering.with_exclusive_prefix_sum(
        sizes, "earlier", col("n_records"), ["path"]
    )
    joined = records.join(runtime.materialize_lookup(offsets.drop("n_records")), "path")
    return joined.withColumn("feature_id", expr("earlier + record_no")).drop("earlier")


def summarize_by_label(records: DataFrame) -> DataFrame:
    """Count records, shards, rings and points per label, using the unrepaired geometry."""
    per_shard = records.groupBy("label", "path").agg(
        count("*").alias("n_records"),
        F.sum(geometry.raw_ring_count()).alias("n_rings"),
        F.sum(geometry.raw_point_count()).alias("n_points"),
    )
    return per_shard.groupBy("label").agg(
        expr("sum(n_records) AS n_records"),
        expr("count(*) AS n_shards"),
        expr("sum(n_rings) AS n_rings"),
        expr("sum(n_points) AS n_points"),
    )


def unpivot_fields(
    records: DataFrame, fields: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot to one row per record and field, with either a text_value or a number_value.

    `fields` contains (name, type, column) tuples.
    """
    field_structs = [
        struct(
            lit(name),
            lit(field_type),
            geometry.raw_point_count(),
            *(
                (
                    col(f"`{column.replace('`', '``')}`")
                    if field_type == value_type
                    else lit(None)
                )
                for value_type in ("text", "number")
            ),
        ).cast(_FIELD_VALUE_SCHEMA)
        for name, field_type, column in fields
    ]
    field_array = array(*field_structs).cast(f"array<{_FIELD_VALUE_SCHEMA}>")
    return records.select("path", "record_no", inline(field_array))


def compute_coordinate_ranges(records: DataFrame) -> DataFrame:
    """Compute each path's finite bounds and count its records with invalid lon/lat coordinates."""
    finite = "filter(flatten(geom.rings), p -> greatest(abs(p[0]), abs(p[1])) < double('inf'))"
    ring_expr = (
        "struct(transform(points, p -> p[0]) AS xs, transform(points, p -> p[1]) AS ys)"
    )
    is_out_of_range = expr("xmin < -180 OR xmax >= 180 OR ymin <= -90 OR ymax > 90")
    has_non_finite = array_size("points") < geometry.raw_point_count()
    return (
        records.withColumn("points", expr(finite))
        .withColumn("rings", expr(f"array({ring_expr})"))
        .withColumns(geometry.box())
        .groupBy("path")
        .agg(
            count_if(is_out_of_range | has_non_finite).alias("n_out_of_range"),
            *aggregates.union_bounds(*BOX),
        )
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate valid records on label and raw rings, keeping the first by path and record_no.

    Adds n_copies and n_shards, the number of shards containing a copy. Duplicates are partially
    aggregated in each task before each shuffle.
    """
    parsed = layer.with_rings(
        layer.with_label(records, "code", "drop"), keep_stored=True
    )
    return (
        parsed.filter("rings IS NOT NULL")
        .groupBy("label", "stored", "path")
        .agg(expr("min(record_no) AS record_no"), expr("count(*) AS n_copies"))
        .groupBy("label", "stored")
        .agg(
            expr("min(struct(path, record_no)) AS first"),
            expr("sum(n_copies) AS n_copies"),
            expr("count(*) AS n_shards"),
        )
        .withColumn("geom", geometry.rings_to_geometry("stored"))
        .select("first.*", "label", "n_copies", "n_shards", "geom")
    )
