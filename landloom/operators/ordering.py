"""Distributed prefix sums over ordered data that is too large for a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct

from landloom import runtime


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows of the same group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    and summed within each partition. Only a partition's last group can continue into the next, so
    just one total per partition is carried over. Range boundaries are sampled, so a checkpoint
    keeps the partitioning stable.
    """
    partitioned = runtime.checkpoint(
        df.withColumn("_amount", value.cast("bigint"))
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    keys = ["_range", *group_by]
    window = (
        Window.partitionBy(keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumn("_within", F.sum("_amount").over(window))
        .join(_compute_partition_offsets(partitioned, group_by), keys, "left")
        .select(*df.columns, expr("nvl(_carried, 0) + nvl(_within, 0)").alias(name))
    )


def _compute_partition_offsets(
    partitioned: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """For each partition after the first, return the preceding group and its running total."""
    totals = partitioned.groupBy("_range", *group_by).agg(
        F.sum("_amount").alias("_carried")
    )
    tails = sorted(
        totals.groupBy("_range").agg(F.max(struct(*group_by, "_carried"))).collect()
    )

    running_totals, offsets = Counter(), []
    for (_, (*group, total)), (next_partition, _) in zip(tails, tails[1:]):
        running_totals[tuple(group)] += total
        offsets.append((next_partition, *group, running_totals[tuple(group)]))
    offsets_df = partitioned.sparkSession.createDataFrame(offsets, totals.schema)
    return runtime.with_join_hint(offsets_df, len(offsets))
