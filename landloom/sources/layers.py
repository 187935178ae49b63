"""Read polygon layers by path, whether written by this library or by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landloom import runtime
from landloom.operators import ordering
from landloom.sources.store import Store

# Alternative geometry column names used by feature services.
GEOMETRY_ALIASES = ("$geometry", "geometry")


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer, renaming its geometry column to `geom` and adding missing id columns.

    `path` may also be one of this library's output folders that contains a `layer` table.

    A missing source_id is derived from the rank of the row's file by name. A missing feature_id
    combines that rank with the row's index in the file. Both are deterministic across runs.
    """
    store = Store(spark, path)
    layer = store.read("layer") if "layer" in store else spark.read.parquet(path)
    if "layer" in store and "is_deleted" in layer.columns:
        layer = layer.filter("NOT is_deleted")
    id_columns = {
        "source_id": col("_rank"),
        "feature_id": F.expr("shiftleft(_rank, 36) + _row"),
    }
    if missing := {
        name: expr for name, expr in id_columns.items() if name not in layer.columns
    }:
        with_metadata = layer.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        file_ranks = ordering.with_exclusive_prefix_sum(
            with_metadata.select("_file").distinct(), "_rank", lit(1), ["_file"]
        )
        ranked = with_metadata.join(runtime.materialize_lookup(file_ranks), "_file")
        layer = ranked.withColumns(missing).drop("_file", "_row", "_rank")
    for name in ("geom", *GEOMETRY_ALIASES):
        if name in layer.columns:
            return layer.withColumnRenamed(name, "geom")
    raise ValueError(f"{path} has no geometry column")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one JSON feature per line into line_id and body columns.

    The ids depend on the input partitioning, so the result is checkpointed to keep them stable.
    """
    lines = spark.read.text(path)
    return runtime.checkpoint(
        lines.selectExpr("monotonically_increasing_id() AS line_id", "value AS body")
    )
