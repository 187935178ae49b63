"""Test that lookups exceeding the broadcast limit still avoid shuffling most rows."""

import pytest

from landloom import runtime
from landloom.operators import joins, tile_index


@pytest.mark.parametrize("limit, is_shuffled", [(100, False), (5, True), (0, True)])
def test_large_tile_sets_are_broadcast_as_bitmasks(
    spark, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(512).selectExpr(
        "id", "int(4 + id div 256) z", "id % 16 tx", "id div 16 ty"
    )
    tiles_df = runtime.checkpoint(df.filter("id % 3 = 0"))
    result_df = tile_index.filter_by_tiles(df, tiles_df)
    assert sorted(result_df.select(df.columns).collect()) == sorted(tiles_df.collect())
    assert (
        "SortMergeJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled


@pytest.mark.parametrize("limit", [1000, 20, 0])
def test_hash_prefilter_preserves_semi_and_anti_join_results(spark, monkeypatch, limit):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(600).selectExpr("id", "nullif(id, 5) AS key")
    keys_df = runtime.checkpoint(df.filter("id % 5 = 0").selectExpr("int(key) AS key"))
    matched_ids = [n for n in range(0, 600, 5) if n != 5]
    assert (
        sorted(row.id for row in joins.semi_join(df, keys_df).collect()) == matched_ids
    )
    unmatched_rows = joins.materialize_anti_join(df, keys_df).collect()
    assert sorted(row.id for row in unmatched_rows) == [
        n for n in range(600) if n not in matched_ids
    ]
