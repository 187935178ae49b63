"""DuckDB SQL equivalents of the queries in `landloom.queries.tiles`."""

from landloom.queries.inputs_sql import (
    EDITED_LAYER_CTE,
    FEATURES_CTE,
    PACKAGES_CTE,
    index,
    intersecting_tiles_sql,
    valid_features_sql,
)

ASSIGN_TILES = f"WITH {FEATURES_CTE} SELECT feature_id, z, tx, ty, label FROM {intersecting_tiles_sql('features')}"

TILE_INDEX = f"WITH {FEATURES_CTE} FROM {index('features')}"

REFRESH_TILES_AFTER_EDITS = f"""
WITH {FEATURES_CTE}, {EDITED_LAYER_CTE}, edited AS {valid_features_sql("edited_layer")},
versions AS (FROM (FROM features UNION ALL BY NAME FROM edited)
             WHERE feature_id IN (SELECT feature_id FROM parcel_edits))
SELECT z, tx, ty,
       CASE WHEN a.weight IS NULL THEN 'add' WHEN b.weight IS NULL THEN 'remove'
            WHEN is_reached THEN 'rewrite' END AS action,
       a.weight AS old_weight, b.weight AS new_weight
FROM {index("features")} a FULL JOIN {index("edited")} b USING (z, tx, ty)
LEFT JOIN (SELECT DISTINCT z, tx, ty, true AS is_reached FROM {intersecting_tiles_sql("versions")})
USING (z, tx, ty)
WHERE action IS NOT NULL"""

PACKAGE_MANIFEST = f"WITH {PACKAGES_CTE} SELECT path, title, description, tags, size_bytes FROM packages"
