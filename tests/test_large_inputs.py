"""Test reader, join, range count and prefix sum code paths that only large inputs exercise."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from landloom import Grid
from landloom.operators import (
    extent_counts,
    joins,
    layer,
    ordering,
    patches,
    squares,
    window_counts,
)
from landloom.sources import images, shapefiles
from landloom.sources.tables import SCHEMAS
from tests.support import codecs
from tests.support.compare import assert_same_rows
from tests.support.made_up import HOME, cell_to_point, make_parcel, square
from tests.support.outputs import collect_cells, get_physical_plan
from tests.support.shapes import CELL_SIZE

BOX = "xmin double, ymin double, xmax double, ymax double"


def random_boxes(count, sample_coordinate):
    pairs = (
        [sorted(float(sample_coordinate()) for _ in range(2)) for _ in "xy"]
        for _ in range(count)
    )
    return [(xs[0], ys[0], xs[1], ys[1]) for xs, ys in pairs]


def test_extent_counts_with_many_slabs_and_duplicate_coordinates(spark):
    rng = random.Random(1)

    def sample_coordinate():
        return rng.choice((7, rng.randrange(20), rng.randrange(400) / 20))

    boxes = [
        (*box, rng.randrange(4, 99)) for box in random_boxes(900, sample_coordinate)
    ]
    extents = random_boxes(300, sample_coordinate)
    result_df = extent_counts.count_intersecting(
        spark.createDataFrame(extents, BOX),
        spark.createDataFrame(boxes, f"{BOX}, n_vertices int"),
        slab_rows=70,
    )
    vertex_counts_by_extent = {
        e: [
            b[4]
            for b in boxes
            if b[0] <= e[2] and b[2] >= e[0] and b[1] <= e[3] and b[3] >= e[1]
        ]
        for e in extents
    }
    assert_same_rows(
        result_df.collect(),
        [
            (*extent, len(counts), sum(counts))
            for extent, counts in vertex_counts_by_extent.items()
        ],
    )


def test_summarizes_windows_spanning_multiple_levels(spark):
    rng = random.Random(2)
    cells = {
        (rng.randrange(-900, 1500), rng.randrange(-700, 900)): rng.randrange(4)
        for _ in range(6000)
    }
    extents = random_boxes(
        120,
        lambda: rng.choice(
            (rng.randrange(-3200, 3200) / 2, rng.randrange(-12, 12) * 128)
        ),
    )
    cells_df = spark.createDataFrame(
        [(*cell, code) for cell, code in cells.items()],
        "cx long, cy long, class_code long",
    )
    result_df = window_counts.summarize_windows(
        spark.createDataFrame(extents, BOX),
        patches.pack(cells_df),
        Grid(1.0, west=0.0, north=0.0),
    )

    def summarize_extent(xmin, ymin, xmax, ymax):
        counts = Counter(
            code
            for (cx, cy), code in cells.items()
            if xmin <= cx + 0.5 <= xmax and ymin <= -cy - 0.5 <= ymax
        )
        dominant_class = max(sorted(counts), key=counts.get, default=None)
        return counts.total(), len(counts), dominant_class, counts[dominant_class]

    assert_same_rows(
        result_df.collect(),
        [(*extent, *summarize_extent(*extent)) for extent in extents],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "LANE_ROWS", 50)
    df = spark.range(900).selectExpr("nullif(if(id < 800, id % 3, id), 2) AS key", "id")
    lookup_df = (
        spark.range(1, 1700)
        .selectExpr("id div 2 AS key", "id AS answer")
        .filter("key != 0")
    )
    salted_df = joins.salted_join(df, lookup_df, ["key"], how)
    assert "_lane" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


def test_null_join_keys_are_spread_across_partitions(skew_sensitive, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 50)
    skew_sensitive.conf.set("spark.sql.adaptive.enabled", "false")
    df = skew_sensitive.range(900).selectExpr("if(id < 800, NULL, id) AS key", "id")
    joined_df = joins.salted_join(
        df, skew_sensitive.range(900).toDF("key"), ["key"], "left"
    )
    assert max(count_rows_per_partition(joined_df)) < 300


def test_high_degree_node_edges_are_spread_across_partitions(
    skew_sensitive, monkeypatch
):
    monkeypatch.setattr(joins, "LANE_ROWS", 10 * joins.HEAVY_ROW_COST)
    skew_sensitive.conf.set("spark.sql.adaptive.enabled", "false")
    edges_df = skew_sensitive.range(1, 900).selectExpr("id AS a", "id div 890 AS b")
    values_df = skew_sensitive.range(900).selectExpr("id", "-id")
    joined_df = joins.with_endpoint_values(edges_df, values_df, max_degree=899)
    assert max(count_rows_per_partition(joined_df)) < 300
    assert (
        joined_df.filter("of_a = -a AND of_b = -b").count() == joined_df.count() == 899
    )


def count_rows_per_partition(df):
    return Counter(
        df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()
    ).values()


@pytest.fixture
def skew_sensitive(spark):
    """Return a session with the AQE skewed-partition threshold lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def test_point_lookup_splits_skewed_partition(skew_sensitive):
    x, y = cell_to_point(1, 1)
    points_df = (
        skew_sensitive.range(20_000)
        .selectExpr(f"{x}D + id * 1e-9 AS x", f"{y}D AS y")
        .distinct()
    )
    parcels_df = skew_sensitive.createDataFrame(
        [make_parcel(1, "7", [square(0, 0, 4)])], SCHEMAS["parcels"]
    )
    result_df = squares.find_features_at_points(
        points_df, layer.get_valid_features(parcels_df)
    )
    assert len(result_df.collect()) == 20_000 and "skew=true" in get_physical_plan(
        result_df
    )


def test_window_summary_splits_skewed_partition(skew_sensitive):
    cells_df = skew_sensitive.range(-20, 20).selectExpr(
        "id AS cx", "id AS cy", "7L AS class_code"
    )
    extents_df = skew_sensitive.range(4096).selectExpr(
        "id % 8D AS xmin",
        "-1D - id div 8 % 8 AS ymin",
        "1D + id div 64 % 8 AS xmax",
        "-double(id div 512) AS ymax",
    )
    result_df = window_counts.summarize_windows(
        extents_df, patches.pack(cells_df), Grid(1.0, west=0.0, north=0.0)
    )
    assert max(
        row.n_cells for row in result_df.collect()
    ) == 8 and "skew=true" in get_physical_plan(result_df)


def test_large_shard_is_read_by_multiple_tasks(spark, table):
    count = 5 * shapefiles.PORTION_RECORDS + 1
    shp = codecs.encode_shp(
        [None if i % 7 else [[(i, 0), (i, 1), (0, 0)]] for i in range(count)]
    )
    dbf = codecs.encode_dbf(DLBM=list(map(str, range(count))))
    shards = shapefiles.find_shards(
        spark, table("shard_files", [("a.shp", None, shp), ("a.dbf", None, dbf)])
    )
    rows = (
        shapefiles.read_records(shards)
        .selectExpr("record_no", "code", "geom.rings[0][0][0]", "spark_partition_id()")
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(i + 1, str(i), None if i % 7 else float(i)) for i in range(count)],
    )
    assert len({row[3] for row in rows}) > 1


def test_large_image_is_read_by_multiple_tasks(table):
    values = [[(column + 3 * row) % 250 for column in range(5000)] for row in range(2)]
    image_df = table(
        "raster_files",
        [("a.tif", None, codecs.encode_tiff(values, cell_to_point(0, 0), CELL_SIZE))],
    )
    expected_pixels = {
        (column, row): values[row][column] for row in range(2) for column in range(5000)
    }
    _, windows = images.scan(image_df)
    rows = (
        images.to_georeferenced_pixels(windows)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [(row.pixel_col, row.pixel_row, row.x, row.y, row.class_code) for row in rows],
        [
            (u, v, *cell_to_point(u + 0.5, v + 0.5), code)
            for (u, v), code in expected_pixels.items()
        ],
    )
    assert len({row.task for row in rows}) > 1
    assert collect_cells(images.to_native_patches(windows)) == expected_pixels
    assert collect_cells(images.resample_to_grid_patches(windows, Grid())) == {
        (HOME[0] + u, HOME[1] + v): code for (u, v), code in expected_pixels.items()
    }


def test_low_resolution_image_is_resampled_by_multiple_tasks(table):
    content = codecs.encode_tiff(
        [[1, 2], [255, 4]], cell_to_point(0, 0), 1500 * CELL_SIZE
    )
    _, windows = images.scan(table("raster_files", [("a.tif", None, content)]), Grid())
    resampled_df = images.resample_to_grid_patches(windows, Grid()).withColumn(
        "task", spark_partition_id()
    )
    counts = patches.class_counts(resampled_df, "task").collect()
    assert len({row.task for row in counts}) > 3
    for code in (1, 2, 4):
        assert (
            sum(row.cell_count for row in counts if row.class_code == code) == 1500**2
        )


def test_prefix_sums_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr("id", "id % 3 = 0 AS is_third")
    actual = ordering.with_exclusive_prefix_sum(
        df, "before", col("id"), ["id"], ["is_third"]
    ).collect()
    for is_third in (True, False):
        group = sorted(row for row in actual if row.is_third == is_third)
        assert [row.before for row in group] == [
            0,
            *accumulate(row.id for row in group[:-1]),
        ]
