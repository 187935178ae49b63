"""Polygon rasterization into patches. A feature covers the cells whose centers it contains.

Polygons are scan-converted in their input partition, so geometry is never shuffled. The output is
run-length encoded as runs of identical patches along a feature's outline. Runs are shuffled before
they are exploded, which distributes the interior of a very large polygon across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from landloom import batches, runtime
from landloom.functions.grids import explode_range
from landloom.kernels import scanline
from landloom.model import Grid
from landloom.operators import layer, patches


def compute_coverage(features: DataFrame, grid: Grid, *keep: str) -> DataFrame:
    """Rasterize each feature independently, returning the `keep` columns, px, py and mask.

    The `keep` columns must identify the feature. Duplicate features are counted once.
    """
    runs = compute_patch_runs(features, grid, keep, solid=False).distinct()
    return _explode_runs(runtime.repartition_for_compute(runs, "py", *keep))


def burn(
    features: DataFrame,
    grid: Grid,
    per: Sequence[str] = (),
    rank: str = "feature_id",
    solid: bool = False,
) -> DataFrame:
    """Burn labels into a single raster, or one raster for each group of the `per` columns.

    Where features overlap, the highest `rank` takes precedence. The `rank` column is kept in the
    output alongside class_code. If `solid` is set, every ring is filled, including holes.
    """
    runs = compute_patch_runs(features, grid, [*per, rank, "label"], solid)
    # As in `patches.resolve_overlaps`, resolve overlaps within each input partition first.
    salted = runtime.repartition_for_compute(
        runs.withColumn("lane", spark_partition_id()), "py", "lane"
    )
    locally_resolved = patches.subtract_higher_ranked(
        _explode_runs(salted), rank, [*per, "lane"]
    ).drop("lane")
    return patches.subtract_higher_ranked(
        locally_resolved, rank, per
    ).withColumnRenamed("label", "class_code")


def compute_patch_runs(
    features: DataFrame, grid: Grid, keep: Sequence[str], solid: bool
) -> DataFrame:
    """Return each feature's `keep` columns and runs of identical patches, without a shuffle."""
    kernel = partial(scanline.patch_runs, grid=grid, solid=solid)
    schema = "py bigint, px_first bigint, px_last bigint, mask bigint"
    return batches.flat_map_rows(
        layer.require_srid(features, grid.srid), kernel, ["rings"], schema, keep
    )


def _explode_runs(runs: DataFrame) -> DataFrame:
    return runs.withColumn("px", explode_range("px_first", "px_last")).drop(
        "px_first", "px_last"
    )
