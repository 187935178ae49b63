"""Join strategies that handle key skew or reduce the data scanned and shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from landloom import runtime
from landloom.functions.grids import explode_range

LANE_ROWS = 1_000_000
# Approximate cost, in ordinary rows, of a row that holds a full document or has a high fan-out.
HEAVY_ROW_COST = 50
# Limits the hot-key broadcast. Any remaining key accounts for less than 0.01% of the rows.
HOTTEST_KEYS = 10_000

MAX_RECTANGLES = 32


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a narrow `lookup`, broadcasting if its row count is low and salting if not."""
    return stored_lookup_join(rows, runtime.checkpoint(lookup), keys, how)


def stored_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a materialized `lookup`. `n_rows` is its row count, if known."""
    n_rows = lookup.count() if n_rows is None else n_rows
    if n_rows > runtime.MAX_BROADCAST_ROWS:
        return salted_join(rows, lookup, keys, how, counts)
    return rows.join(runtime.with_join_hint(lookup, n_rows), list(keys), how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join wide `rows` to materialized `keys`, shuffling few or no unmatched rows."""
    if (n_keys := keys.count()) > runtime.MAX_BROADCAST_ROWS:
        rows = (
            _with_bloom_filter_flag(rows, keys).filter("_may_match").drop("_may_match")
        )
    return rows.join(runtime.with_join_hint(keys, n_keys), keys.columns, "left_semi")


def materialize_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Checkpoint the wide `rows` with no match in materialized `keys`, shuffling few or none."""
    if (n_keys := keys.count()) <= runtime.MAX_BROADCAST_ROWS:
        unmatched = rows.join(
            runtime.with_join_hint(keys, n_keys), keys.columns, "left_anti"
        )
        return runtime.checkpoint(unmatched.select(rows.columns))
    flagged = runtime.checkpoint(_with_bloom_filter_flag(rows, keys))
    false_positives = flagged.filter("_may_match").join(
        keys.hint("merge"), keys.columns, "left_anti"
    )
    unmatched = flagged.filter("NOT _may_match").unionByName(
        runtime.checkpoint(false_positives)
    )
    return unmatched.drop("_may_match")


def with_endpoint_values(
    pairs: DataFrame, values: DataFrame, max_degree: int
) -> DataFrame:
    """Add `of_a` and `of_b` to pairs (a, b) from materialized, possibly wide (node, value) rows.

    `max_degree` is an upper bound on the pairs per node. If it exceeds a salt bucket's capacity,
    `pairs` is scanned once more per endpoint to find the high-degree nodes, which are then salted.
    """
    joined = pairs
    for endpoint in ("a", "b"):
        endpoint_values = values.toDF(endpoint, f"of_{endpoint}")
        if max_degree * HEAVY_ROW_COST <= LANE_ROWS:
            joined = joined.join(endpoint_values.hint("merge"), endpoint)
        else:
            degrees = pairs.groupBy(endpoint).count()
            joined = salted_join(
                joined,
                endpoint_values,
                [endpoint],
                counts=degrees,
                row_cost=HEAVY_ROW_COST,
            )
    return joined


def compute_bounding_rectangles(cells: DataFrame) -> list[tuple[int, int, int, int]]:
    """Cover all (column, row) cells with a bounded number of (left, top, right, bottom) rectangles.

    Nearby cells share a rectangle, so the bounds are tight when the cells form a few clusters.
    """
    bucket = expr(f"pmod(xxhash64(x >> 3, y >> 3), {MAX_RECTANGLES})")
    bounds = (
        cells.toDF("x", "y")
        .groupBy(bucket)
        .agg(F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    )
    return [row[1:] for row in bounds.collect()]


def lookup_rows_by_location(
    table: DataFrame, keys: DataFrame, x: str, y: str
) -> DataFrame:
    """Semi-join a stored table to materialized `keys`, pruning the scan by their x and y ranges."""
    predicates = [
        f"{x} >= {left} AND {x} <= {right} AND {y} >= {top} AND {y} <= {bottom}"
        for left, top, right, bottom in compute_bounding_rectangles(keys.select(x, y))
    ]
    candidates = table.filter(" OR ".join(["false", *predicates]))
    matched = candidates.join(runtime.with_join_hint(keys), keys.columns, "left_semi")
    return matched.select(table.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    row_cost: int = 1,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key. Supports inner, left, semi and anti joins.

    Rows with a hot key are spread across salt buckets, and only that key's lookup rows are
    replicated to each bucket. Adaptive query execution cannot do this when the lookup comes
    directly from an aggregation. Neither side is ever broadcast based on a size estimate.

    Detecting hot keys takes an extra scan of `rows`, unless `counts` provides each key's `count`.
    A higher `row_cost` means fewer rows per bucket. Null keys never match and get arbitrary salts.
    """
    keys = list(keys)
    counts = rows.groupBy(keys).count() if counts is None else counts
    ranked_keys = (
        counts.filter(f"count > {LANE_ROWS // row_cost}")
        .selectExpr(*keys, f"ceil(count * {row_cost} / {LANE_ROWS}) AS _lanes")
        .orderBy(desc("_lanes"))
    )
    hot_key_rows = ranked_keys.take(HOTTEST_KEYS)
    if not hot_key_rows:
        return rows.join(lookup.hint("merge"), keys, how)

    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_key_rows, ranked_keys.schema)
    )
    row_hash = xxhash64(*rows.columns)
    has_null_key = array_max(array(*map(isnull, keys)))
    salt = when(has_null_key, row_hash).otherwise(
        pmod(row_hash, expr("nvl(_lanes, 1)"))
    )
    salted = rows.join(hot_keys, keys, "left").withColumn("_lane", salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_lane", explode_range(0, "nvl(_lanes, 1) - 1")
    )
    joined = salted.join(replicated.drop("_lanes").hint("merge"), [*keys, "_lane"], how)
    return joined.drop("_lane", "_lanes")


def _with_bloom_filter_flag(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `_may_match` using a broadcast Bloom filter of bounded size that sets one bit per key."""
    key_hash = xxhash64(*keys.columns)
    bit_position = {
        "_word": pmod(shiftright(key_hash, 6), lit(max(runtime.MAX_BROADCAST_ROWS, 1))),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    # Cast the keys to the types in `rows`, since equal numbers of different types hash differently.
    cast_keys = keys.select(
        *(keys[name].try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    key_bits = cast_keys.toDF(*keys.columns).withColumns(bit_position)
    bitmap = key_bits.groupBy("_word").agg(expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    joined = rows.withColumns(bit_position).join(
        broadcast(runtime.checkpoint(bitmap)), "_word", "left"
    )
    flagged = joined.withColumn("_may_match", expr("getbit(nvl(_bits, 0L), _bit) = 1"))
    return flagged.drop(*bit_position, "_bits")
