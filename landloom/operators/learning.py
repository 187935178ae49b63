"""Machine learning on layers and rasters: label prediction and landscape clustering."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    expr,
    from_json,
    lit,
    struct,
    var_pop,
    when,
)

from landloom import runtime
from landloom.functions import masks
from landloom.operators import summaries

CLASSES_AT_ONCE = 512
PROFILES_PER_TASK = 500_000

_MODEL = """array<struct<label: bigint, prior: double,
                         measures: array<struct<mean: double, variance: double>>>>"""


def predict_labels(
    train_df: DataFrame, df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Add predicted_label and confidence to `df` using Gaussian naive Bayes.

    Training is a single aggregation over the rows with a `label`. Null and non-finite values are
    ignored individually, so no row is excluded. Both outputs are null if there are no training
    rows. The model is embedded in the query plan as a literal, in bounded batches of classes.
    """
    finite_values = [
        when(F.abs(name) < 1e100, col(name).cast("double")) for name in input_cols
    ]
    class_stats = _compute_class_statistics(train_df, finite_values).toLocalIterator()

    initial_best = "struct(bigint(NULL) AS label, double('-inf') AS score, 0D AS mass)"
    scored = df.withColumns(
        {"_values": array(*finite_values), "_best": expr(initial_best)}
    )
    for batch_index, batch in enumerate(
        itertools.batched(class_stats, CLASSES_AT_ONCE)
    ):
        scored = _score_classes(
            runtime.checkpoint(scored) if batch_index else scored, batch
        )
    return scored.selectExpr(
        *df.columns,
        "_best.label AS predicted_label",
        "round(try_divide(1, _best.mass), 6) AS confidence",
    )


def _compute_class_statistics(
    train_df: DataFrame, values: Sequence[Column]
) -> DataFrame:
    """Compute each label's log prior and per-column mean and variance, sorted by label.

    Variances are smoothed with one pseudo-observation of the global variance to stabilize rare
    classes. Casting to single precision drops the trailing digits that depend on summation order.
    """
    moments = [
        struct(count(v).alias("n"), avg(v).alias("mean"), var_pop(v).alias("variance"))
        for v in values
    ]
    stats = runtime.checkpoint(
        train_df.rollup("label").agg(
            count("*").alias("n"), array(*moments).alias("own")
        )
    )
    smoothed_moments = """zip_with(own, overall, (a, b) -> struct(
        float(nvl(a.mean, b.mean)) AS mean,
        float((a.n * nvl(a.variance, 0) + b.variance) / (a.n + 1)) AS variance))"""
    return (
        stats.filter("label IS NOT NULL")
        .withColumn("overall", stats.filter("label IS NULL").select("own").scalar())
        .selectExpr("label", "ln(n) AS prior", f"{smoothed_moments} AS measures")
        .orderBy("label")
    )


def _score_classes(scored: DataFrame, classes: Sequence[Row]) -> DataFrame:
    """Update `_best` with a batch of classes. Its `mass` is sum(likelihood) / max(likelihood)."""
    model = from_json(
        lit(json.dumps([row.asDict(recursive=True) for row in classes])), _MODEL
    )
    candidates = """transform(_model, c -> struct(c.label AS label, aggregate(
        zip_with(_values, c.measures,
                 (value, m) -> ln(m.variance) + try_divide(pow(value - m.mean, 2), m.variance)),
        c.prior, (score, misfit) -> score - least(nvl(misfit, 0), 1e300) / 2) AS score))"""
    best = f"""aggregate({candidates}, _best, (b, c) -> struct(
        if(c.score > b.score, c.label, b.label) AS label,
        greatest(c.score, b.score) AS score,
        if(c.score > b.score, b.mass * exp(b.score - c.score) + 1,
                              b.mass + exp(c.score - b.score)) AS mass))"""
    return (
        scored.withColumn("_model", model)
        .withColumn("_best", expr(best))
        .drop("_model")
    )


def cluster_landscapes(
    raster: DataFrame, legend: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster 16x16 cell squares by their class group proportions using k-means.

    Returns square_x, square_y, n_cells and cluster_no. Partitioning and sort order depend only on
    the row count and keys, so a given seed is reproducible on any number of executors.
    """
    group_rows = legend.select("class_group").distinct().dropna().collect()
    groups = sorted({name for (name,) in group_rows} | {summaries.DEFAULT_GROUP})
    group_counts = [
        F.sum(when(col("class_group") == name, bit_count("mask")).otherwise(0))
        for name in groups
    ]
    square_keys = ["square_x", "square_y"]
    profiles = runtime.checkpoint(
        summaries.with_class_group(raster, legend)
        .groupBy(expr("px >> 1 AS square_x"), expr("py >> 1 AS square_y"))
        .agg(masks.cell_count().alias("n_cells"), array(*group_counts).alias("cells"))
        .selectExpr(
            *square_keys, "n_cells", "transform(cells, n -> n / n_cells) AS shares"
        )
    )
    # K-means requires at least two distinct points.
    n_squares, has_variation = profiles.selectExpr(
        "count(*)", "min(shares) != max(shares)"
    ).first()
    if not has_variation:
        return profiles.selectExpr(*square_keys, "n_cells", "0 AS cluster_no")
    vectors = profiles.withColumn("features", array_to_vector("shares")).drop("shares")
    train_df = vectors.repartition(
        max(math.ceil(n_squares / PROFILES_PER_TASK), 4), *square_keys
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=40, tol=1e-3, predictionCol="cluster_no"
    ).fit(train_df.sortWithinPartitions(*square_keys))
    return model.transform(vectors).drop("features")
