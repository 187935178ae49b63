"""DuckDB SQL reference queries for `landloom.queries.mosaics`."""

from landloom.queries.inputs_sql import (
    CELL,
    DATA_CELLS,
    MOSAIC_CTE,
    downsample_sql,
    covered,
    mosaic_sql,
    geometry_metrics_sql,
)

_IS_EARLIER_LOAD = "loaded_at < TIMESTAMP '2024-03-15 00:00:00'"
_STATISTICS = """count(class_code) AS n_cells,
       min(class_code) AS min_code, max(class_code) AS max_code,
       avg(class_code) AS mean_code, stddev_pop(class_code) AS stddev_code"""
_FOOTPRINTS_CTE = f"""footprints AS (
    SELECT raster_id, count(*) AS n, min(cx) AS cx_min, min(cy) AS cy_min,
           max(cx) AS cx_max, max(cy) AS cy_max
    FROM {DATA_CELLS} GROUP BY ALL)"""

EXCLUDE_DUPLICATES = f"""
SELECT raster_id, path,
       CASE WHEN held IS NOT NULL THEN 'in_mosaic' WHEN raster_id = lowest THEN 'added'
            ELSE 'repeat' END AS verdict,
       coalesce(held, lowest) AS kept_raster_id
FROM (SELECT *, min(raster_id) FILTER ({_IS_EARLIER_LOAD}) OVER (PARTITION BY path) AS held,
             min(raster_id) OVER (PARTITION BY path) AS lowest
      FROM raster_loads)
WHERE NOT {_IS_EARLIER_LOAD}"""

MOSAIC_CATALOG = f"""
WITH {_FOOTPRINTS_CTE}
SELECT raster_id, path, srid, {CELL} AS cell_size, coalesce(n, 0) AS n_cells,
       cx_min, cy_min, cx_max, cy_max
FROM (SELECT raster_id FROM raster_loads UNION SELECT raster_id FROM raster_cells)
LEFT JOIN raster_loads USING (raster_id) LEFT JOIN footprints USING (raster_id)"""

MOSAIC_BOUNDARY = f"""
WITH {_FOOTPRINTS_CTE},
ground AS (SELECT DISTINCT cy, unnest(generate_series(cx_min, cx_max)) AS cx
           FROM (SELECT *, unnest(generate_series(cy_min, cy_max)) AS cy FROM footprints)),
spans AS (SELECT cy, min(cx) AS cx_min, max(cx) AS cx_max
          FROM (SELECT *, cx - row_number() OVER (PARTITION BY cy ORDER BY cx) AS span FROM ground)
          GROUP BY cy, span)
SELECT cx_min, min(cy) AS cy_min, cx_max, max(cy) AS cy_max,
       (cx_max - cx_min + 1) * count(*) AS n_cells
FROM (SELECT *, cy - row_number() OVER (PARTITION BY cx_min, cx_max ORDER BY cy) AS pile FROM spans)
GROUP BY cx_min, cx_max, pile"""

MOSAIC_FLATTEN = f"WITH {MOSAIC_CTE} FROM mosaic"

MOSAIC_SEAM_CONFLICTS = f"""
SELECT a.raster_id AS raster_a, b.raster_id AS raster_b, count(*) AS n_shared,
       count(*) FILTER (a.class_code != b.class_code) AS n_different
FROM {DATA_CELLS} a JOIN {DATA_CELLS} b USING (cx, cy)
WHERE a.raster_id < b.raster_id GROUP BY ALL"""

APPEND_RASTERS_TO_MOSAIC = f"""
WITH accepted AS (SELECT DISTINCT ON (path) * FROM raster_loads WHERE coalesce(srid, 4610) = 4610
                  ORDER BY loaded_at, raster_id),
delivered AS (FROM raster_cells JOIN accepted USING (raster_id))
SELECT class_code, count(a.raster_id) AS cells_before, count(b.raster_id) AS cells_after,
       count(*) FILTER (a.raster_id IS NULL) AS cells_gained
FROM {mosaic_sql(f"(FROM delivered WHERE {_IS_EARLIER_LOAD})")} a
FULL JOIN {mosaic_sql("delivered")} b USING (cx, cy, class_code)
GROUP BY ALL"""

BUILD_PYRAMIDS = f"FROM {downsample_sql(DATA_CELLS, '[1, 2, 3]', 'raster_id,')}"

BUILD_OVERVIEWS = f"WITH {MOSAIC_CTE} FROM {downsample_sql('mosaic', '[1, 2, 3]')}"

RASTER_STATISTICS = f"SELECT raster_id, {_STATISTICS} FROM (SELECT DISTINCT * FROM raster_cells) GROUP BY ALL"

ESTIMATE_STATISTICS = f"WITH {MOSAIC_CTE} SELECT {_STATISTICS} FROM mosaic WHERE cx % 7 = 0 AND cy % 7 = 0"

ATTRIBUTE_TABLE = f"""
WITH {MOSAIC_CTE}
SELECT class_code, count(*) AS cell_count, count(*) / sum(count(*)) OVER () AS share,
       class_name, colour
FROM mosaic LEFT JOIN land_classes USING (class_code) GROUP BY class_code, class_name, colour"""

DISTRICT_CLASS_COUNTS = f"""
WITH {MOSAIC_CTE}, zones AS {geometry_metrics_sql("districts")}
SELECT district_id, class_code, district_name, count(*) AS cell_count,
       count(*) / sum(count(*)) OVER (PARTITION BY district_id) AS share
FROM {covered("zones", "district_id")} JOIN mosaic USING (cx, cy) JOIN districts USING (district_id)
GROUP BY district_id, class_code, district_name"""

CLASS_GROUP_HECTARES = f"""
WITH {MOSAIC_CTE}
SELECT coalesce(class_group, 'other') AS class_group, count(DISTINCT class_code) AS n_classes,
       count(*) AS cell_count,
       sum(pow(6371008.8 * radians({CELL}), 2)
           * cos(radians(90 - (cy + 0.5::DOUBLE) * {CELL})) / 10000) AS hectares
FROM mosaic LEFT JOIN land_classes USING (class_code) GROUP BY 1"""

_FILL_PASS_CTE = """
after_{1} AS MATERIALIZED (
    FROM after_{0} UNION ALL
    SELECT cx, cy, first(class_code ORDER BY votes DESC, class_code), {1}
    FROM (SELECT cx + side % 3 - 1 AS cx, cy + side // 3 - 1 AS cy, class_code, count(*) AS votes
          FROM (SELECT *, unnest(range(9)) AS side FROM after_{0}) GROUP BY ALL)
    ANTI JOIN after_{0} USING (cx, cy)
    GROUP BY cx, cy HAVING sum(votes) >= 5)"""

FILL_MOSAIC_GAPS = f"""
WITH {MOSAIC_CTE}, after_0 AS (SELECT cx, cy, class_code, 0 AS fill_round FROM mosaic),
{",".join(_FILL_PASS_CTE.format(iteration, iteration + 1) for iteration in range(5))}
FROM after_5 WHERE fill_round > 0"""
