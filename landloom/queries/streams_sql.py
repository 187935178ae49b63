"""DuckDB SQL equivalents of the final results of `landloom.queries.streams`."""

from landloom.queries.inputs_sql import (
    EDITED_LAYER_CTE,
    MOSAIC_CTE,
    PACKAGES_CTE,
    geometry_metrics_sql,
    intersecting_tiles_sql,
    valid_features_sql,
)

STREAM_LAYER_CLASS_AREAS = f"""
WITH {EDITED_LAYER_CTE}
SELECT label, count(*) AS n_features, count(last_edit_id) AS n_edited, sum(area) AS area
FROM {valid_features_sql("edited_layer")} GROUP BY ALL"""

STREAM_STALE_TILES = f"""
WITH edits AS {geometry_metrics_sql("(SELECT DISTINCT ON (edit_id) * FROM parcel_edits)")}
SELECT edited_at::DATE AS edit_day, tx, ty, count(*) AS n_edits,
       count(DISTINCT feature_id) AS n_features,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS n_late,
       max(edited_at) AS last_edited_at
FROM {intersecting_tiles_sql("edits", "[16]")} GROUP BY ALL"""

STREAM_MOSAIC_UPDATES = f"""
WITH {MOSAIC_CTE}
SELECT cx >> 8 AS block_x, cy >> 8 AS block_y, class_code, count(*) AS cell_count
FROM mosaic GROUP BY ALL"""

STREAM_PACKAGE_MANIFEST = f"""
WITH {PACKAGES_CTE}
SELECT DISTINCT ON (title) title, path, size_bytes, modified_at,
       count(*) OVER (PARTITION BY title) AS n_files, description, tags
FROM packages ORDER BY modified_at DESC, path DESC"""
