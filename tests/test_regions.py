"""Tests for connected components, region polygonization and raster cleanup."""

import random

import pytest

from landloom import runtime
from landloom.operators import components, joins, mosaic, regions
from landloom.queries import layers, mosaics
from tests.support.compare import assert_same_rows
from tests.support.made_up import square


def test_contraction_handles_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_ONE_TASK", 40)
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    pairs = [nodes[i : i + 2] for i in range(800, 900, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *map(tuple, pairs),
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        components_df.collect(),
        [(node, min(group)) for group in (chain, star, *pairs) for node in group],
    )


@pytest.mark.parametrize(
    "query",
    [
        layers.dissolve_same_class,
        mosaics.polygonize_mosaic,
        mosaics.sieve_small_regions,
    ],
)
def test_contraction_and_salting_preserve_results(
    spark, data_folders, expected, monkeypatch, query
):
    monkeypatch.setattr(components, "LINKS_IN_ONE_TASK", 3)
    monkeypatch.setattr(joins, "LANE_ROWS", 1)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    expected_rows = getattr(expected["odd"], query.__name__)()
    assert_same_rows(query(spark, data_folders["odd"]).collect(), expected_rows)
