"""Data quality checks for the features of a layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom import batches, runtime
from landloom.functions.geometry import HAS_THREE_POINTS, IS_CLOSED, SIGNED_AREA
from landloom.kernels import crossings
from landloom.operators.layer import with_label, with_rings

# Row-level checks: each problem name maps to the SQL predicate that detects it.
_ROW_CHECKS = {
    "no_label": "label IS NULL",
    "unknown_class": "label IS NOT NULL AND is_listed IS NULL",
    "unsound": "rings IS NULL",
    "short_ring": "array_size(rings) < array_size(stored)",
    "open_ring": f"""rings IS NOT NULL
        AND exists(stored, r -> if({HAS_THREE_POINTS}, NOT {IS_CLOSED}, false))""",
    "repeated_point": """exists(rings, r -> exists(sequence(1, size(r.xs) - 1),
        i -> r.xs[i] = r.xs[i - 1] AND r.ys[i] = r.ys[i - 1]))""",
    "no_shell": f"NOT exists(rings, r -> {SIGNED_AREA} < 0)",
    "self_crossing": "crosses_itself",
}


def find_problems(
    layer: DataFrame, legend: DataFrame, field: str = "dlbm"
) -> DataFrame:
    """Return one row per feature and failed check: feature_id, problem, source_id.

    Row-level checks run map-side. Only their results are shuffled, to detect duplicate features
    ('repeated_row').
    """
    self_intersects = batches.map_column(
        layer.sparkSession, crossings.crosses_itself, "boolean"
    )
    known_labels = runtime.with_join_hint(
        legend.selectExpr("class_code AS label", "true AS is_listed")
    )
    check_results = (
        with_rings(with_label(layer, field), keep_stored=True)
        .withColumn("crosses_itself", self_intersects("rings"))
        .join(known_labels, "label", "left")
        .groupBy("feature_id", "source_id")
        .agg(
            expr("count(*) > 1 AS repeated_row"),
            *(
                expr(f"any({predicate}) AS {name}")
                for name, predicate in _ROW_CHECKS.items()
            ),
        )
    )
    unpivoted = check_results.unpivot(
        ["feature_id", "source_id"], None, "problem", "is_found"
    )
    return unpivoted.filter("is_found").select("feature_id", "problem", "source_id")
