"""Tests for grid-based pair verification, which shuffles each payload to a cell only once."""

import itertools

import numpy as np

from landloom import batches
from landloom.llm import pair_grid, storage


def test_verifies_all_dense_pairs_without_shuffling_text_per_pair(spark, monkeypatch):
    def are_equal(left, right):
        return np.array([a == b for a, b in zip(left.to_pylist(), right.to_pylist())])

    def spy_map_groups(df, kernel, keys, *args):
        if keys == ["cell"]:
            shuffled_counts.append(
                len(pair_grid._deserialize_columns(df.toArrow()["rows"])[0])
            )
        return map_groups(df, kernel, keys, *args)

    shuffled_counts = []
    map_groups = batches.map_groups
    nodes_df = spark.range(-200, 200, 1, 2)
    monkeypatch.setattr(batches, "map_groups", spy_map_groups)
    texts_df = nodes_df.selectExpr("id AS node", "string(pmod(id, 37)) AS text")
    adj_df = nodes_df.filter("id < 199").selectExpr(
        "id AS node", "sequence(id + 1, 199) AS partners"
    )
    pairs = list(itertools.combinations(range(-200, 200), 2))
    with storage.scratch(spark, "grid") as materialize:
        chunks = pair_grid.verify_pairs(
            adj_df.union(adj_df), texts_df, are_equal, 2, materialize
        )
        actual = [tuple(row) for verified_df in chunks for row in verified_df.collect()]
    assert sorted(actual) == [(a, b) for a, b in pairs if (a - b) % 37 == 0]
    assert len(shuffled_counts) == 2 and 0 < sum(shuffled_counts) < len(pairs) / 4
