"""DuckDB SQL equivalents of the queries in `landloom.queries.views`."""

from landloom.queries.inputs_sql import (
    CELL,
    FEATURES_CTE,
    MOSAIC_CTE,
    WINDING,
    edges_sql,
    index,
)

_REQUESTS = """requests AS (
    SELECT DISTINCT *, CASE
        WHEN coalesce(xmin, ymin, xmax, ymax) IS NULL THEN 'none'
        WHEN isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)
             AND xmin <= xmax AND ymin <= ymax THEN 'proper' ELSE 'bad' END AS extent_kind
    FROM map_requests)"""

BATCH_EXTENT_COUNTS = f"""
WITH {FEATURES_CTE}, {_REQUESTS}
SELECT request_id, extent_kind, if(extent_kind = 'bad', NULL, count(feature_id)) AS n_features,
       if(extent_kind = 'bad', NULL, coalesce(sum(f.n_vertices), 0))::BIGINT AS n_vertices
FROM requests r LEFT JOIN features f ON extent_kind = 'none'
     OR f.xmin <= r.xmax AND f.xmax >= r.xmin AND f.ymin <= r.ymax AND f.ymax >= r.ymin
GROUP BY request_id, extent_kind"""

MOSAIC_WINDOW_COUNTS = f"""
WITH {MOSAIC_CTE}, {_REQUESTS},
counts AS (
    SELECT request_id, class_code, count(*) AS n
    FROM requests JOIN mosaic ON -180 + (cx + 0.5::DOUBLE) * {CELL} BETWEEN xmin AND xmax
                             AND 90 - (cy + 0.5::DOUBLE) * {CELL} BETWEEN ymin AND ymax
    GROUP BY ALL)
SELECT request_id, coalesce(sum(n), 0)::BIGINT AS n_cells, count(n) AS n_classes,
       first(class_code ORDER BY n DESC, class_code) AS top_code, coalesce(max(n), 0) AS top_cells
FROM requests LEFT JOIN counts USING (request_id) WHERE extent_kind = 'proper' GROUP BY ALL"""

RESOLVE_REQUEST_TILES = f"""
WITH {FEATURES_CTE}, {_REQUESTS},
asked AS (
    SELECT *, least(greatest(floor(log2(295828763.795777 / map_scale) + 0.5), 0), 19)::INT
              AS wanted_z
    FROM requests WHERE extent_kind = 'proper' AND isfinite(map_scale) AND map_scale > 0)
SELECT request_id, wanted_z, z, tx, ty
FROM asked LEFT JOIN {index("features")}
  ON tx = floor(((xmin + xmax) / 2 + 180) / (360 / pow(2, z)))
 AND ty = floor((90 - (ymin + ymax) / 2) / (360 / pow(2, z)))
 AND (z = wanted_z OR z < wanted_z AND weight <= 1000)"""

IDENTIFY_CLICKS = f"""
WITH {FEATURES_CTE}, {MOSAIC_CTE},
clicks AS (SELECT DISTINCT request_id, click_x AS x, click_y AS y FROM map_requests
           WHERE x >= -180 AND x < 180 AND y > -90 AND y <= 90),
hits AS (
    SELECT request_id, feature_id, label
    FROM clicks JOIN features ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    JOIN {edges_sql("features")} USING (feature_id)
    GROUP BY request_id, feature_id, label HAVING sum({WINDING}) != 0)
SELECT request_id, count(feature_id) AS n_hits, max(feature_id) AS feature_id,
       arg_max(label, feature_id) AS label, any_value(class_code) AS mosaic_code
FROM clicks LEFT JOIN hits USING (request_id)
LEFT JOIN mosaic ON cx = floor((x + 180) / {CELL}) AND cy = floor((90 - y) / {CELL})
GROUP BY ALL"""
