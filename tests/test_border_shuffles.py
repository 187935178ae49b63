"""Test that shared-border simplification shuffles each geometry only once."""

from landloom.model import TileScheme
from landloom.operators import layer, simplify


def test_materialized_geometry_is_not_reshuffled(table):
    features_df = layer.get_valid_features(table("parcels")).select(
        "feature_id", "label", "rings"
    )
    simplified_df = simplify.simplify_shared_borders(features_df, TileScheme())
    assert (
        "Exchange" not in simplified_df._jdf.queryExecution().executedPlan().toString()
    )
    assert simplified_df.count() == layer.deduplicate_features(
        features_df
    ).count() * len(simplify.LEVELS)
