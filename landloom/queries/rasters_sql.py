"""DuckDB SQL equivalents of the queries in `landloom.queries.rasters`."""

from landloom.queries.inputs_sql import (
    EDITED_LAYER_CTE,
    FEATURES_CTE,
    MOSAIC_CTE,
    rasterize_sql,
    covered,
    valid_features_sql,
)

_COVERED_CTE = f"covered AS {covered('features')}"

RASTERIZE = f"WITH {FEATURES_CTE} FROM {rasterize_sql('features')}"

LAYER_CLASS_COUNTS = (
    f"SELECT class_code, count(*) AS cell_count FROM ({RASTERIZE}) GROUP BY ALL"
)

RASTERIZE_PER_SOURCE = f"""
WITH {FEATURES_CTE}, {_COVERED_CTE},
cells AS (SELECT source_id, cy, cx, arg_max(label, feature_id) AS class_code
          FROM covered JOIN features USING (feature_id) GROUP BY ALL)
SELECT source_id, cy, min(cx) AS cx_first, max(cx) AS cx_last, class_code
FROM (SELECT *, cx - row_number() OVER (PARTITION BY source_id, cy, class_code ORDER BY cx) AS run
      FROM cells)
GROUP BY source_id, cy, class_code, run"""

LAYER_TO_CLASS_IMAGE = f"""
WITH {FEATURES_CTE}
SELECT class_code, count(*) AS cell_count
FROM (SELECT arg_max(label, (source_id, feature_id)) AS class_code
      FROM {covered("features", solid=True)} JOIN features USING (feature_id) GROUP BY cx, cy)
GROUP BY ALL"""

REFRESH_RASTER_AFTER_EDITS = f"""
WITH {FEATURES_CTE}, {EDITED_LAYER_CTE}, edited AS {valid_features_sql("edited_layer")}
SELECT cx, cy, a.class_code AS old_code, b.class_code AS new_code
FROM {rasterize_sql("features")} a FULL JOIN {rasterize_sql("edited")} b USING (cx, cy)
WHERE old_code IS DISTINCT FROM new_code"""

CLASS_AREA_ERROR = f"""
WITH {FEATURES_CTE}
SELECT label, n_features, vector_area, coalesce(n, 0) AS cell_count,
       cell_count / nullif(vector_area, 0) AS ratio
FROM (SELECT label, count(*) AS n_features, sum(area) AS vector_area FROM features GROUP BY ALL)
LEFT JOIN (SELECT class_code AS label, count(*) AS n FROM {rasterize_sql("features")} GROUP BY ALL)
USING (label)"""

FEATURES_LOST_IN_RASTER = f"""
WITH {FEATURES_CTE}, {_COVERED_CTE}
SELECT feature_id, label, count(winner) AS n_covered,
       if(count(winner) = 0, 'too_small', 'hidden') AS reason, max(winner) AS hidden_by
FROM features
LEFT JOIN (SELECT *, max(feature_id) OVER (PARTITION BY cx, cy) AS winner FROM covered)
USING (feature_id)
GROUP BY feature_id, label HAVING count(*) FILTER (winner = feature_id) = 0"""

HOLE_FILL_EFFECT = f"""
WITH {FEATURES_CTE}
SELECT a.class_code AS open_code, b.class_code AS filled_code, count(*) AS n_cells
FROM {rasterize_sql("features")} a FULL JOIN {rasterize_sql("features", solid=True)} b USING (cx, cy)
WHERE open_code IS DISTINCT FROM filled_code GROUP BY ALL"""

OVERLAPPING_FEATURES = f"""
WITH {FEATURES_CTE}, {_COVERED_CTE},
claims AS (SELECT feature_id, label, source_id, cx, cy
           FROM covered JOIN features USING (feature_id))
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS n_cells,
       a.label = b.label AS same_label, a.source_id = b.source_id AS same_source
FROM claims a JOIN claims b USING (cx, cy) WHERE a.feature_id < b.feature_id GROUP BY ALL"""

PARCEL_MAJORITY_CLASS = f"""
WITH {FEATURES_CTE}, {_COVERED_CTE}, {MOSAIC_CTE},
votes AS (SELECT feature_id, class_code, count(*) AS n_cells, count(class_code) AS n
          FROM covered LEFT JOIN mosaic USING (cx, cy) GROUP BY ALL)
SELECT *, majority_code = label AS agrees
FROM (SELECT feature_id, label, coalesce(sum(n_cells), 0)::BIGINT AS n_covered,
             coalesce(sum(n), 0)::BIGINT AS n_data,
             first(class_code ORDER BY n DESC, class_code) AS majority_code,
             coalesce(max(n), 0) AS n_majority
      FROM features LEFT JOIN votes USING (feature_id) GROUP BY ALL)"""

CLASS_CHANGE_MATRIX = f"""
WITH {FEATURES_CTE}, {MOSAIC_CTE}
SELECT a.class_code AS old_code, b.class_code AS new_code, count(*) AS n_cells
FROM mosaic a FULL JOIN {rasterize_sql("features")} b USING (cx, cy) GROUP BY ALL"""
