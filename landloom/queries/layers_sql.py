"""DuckDB SQL reference queries for `landloom.queries.layers`."""

from landloom.queries.inputs_sql import (
    EDITED_LAYER_CTE,
    FEATURES_CTE,
    IN_STUDY_AREA,
    LABEL,
    RING_AREA,
    WINDING,
    edges_sql,
    geometry_metrics_sql,
)

_SHAPES_CTE = f"shapes AS {geometry_metrics_sql(f'(SELECT DISTINCT ON (feature_id) *, {LABEL} AS label FROM parcels)')}"

SELECT_FIELDS = """
SELECT feature_id, source_id, dlbm, slope, coalesce(len(geom.rings), 0)::INT AS n_rings,
       coalesce(len(flatten(geom.rings)), 0)::INT AS n_points
FROM parcels"""

FILTER_EXTENT = f"""
SELECT feature_id, source_id, dlbm, xmin, ymin, xmax, ymax
FROM {geometry_metrics_sql("parcels")} WHERE {IN_STUDY_AREA}"""

CAST_LABEL = rf"""
SELECT DISTINCT feature_id, dlbm, {LABEL} AS label,
       CASE WHEN label IS NOT NULL THEN NULL
            WHEN regexp_matches(dlbm, '[^ \t\r\n]') THEN 'malformed' ELSE 'missing' END AS problem
FROM parcels"""

RINGS_TO_SOLID_PARTS = f"""
WITH {_SHAPES_CTE}
SELECT feature_id, part_no, len(r)::INT AS n_vertices, abs({RING_AREA}) AS area,
       list_min([p[1] FOR p IN r]) AS xmin, list_min([p[2] FOR p IN r]) AS ymin,
       list_max([p[1] FOR p IN r]) AS xmax, list_max([p[2] FOR p IN r]) AS ymax
FROM (SELECT feature_id, unnest(rings) AS r, generate_subscripts(rings, 1)::INT - 1 AS part_no
      FROM shapes)"""

RINGS_TO_MULTIPOLYGON = f"""
WITH {_SHAPES_CTE},
each_ring AS (
    SELECT feature_id, ring_no, stood_at, len(r)::INT AS n_vertices, {RING_AREA} AS signed_area,
           r[1][1] AS x, r[1][2] AS y
    FROM (SELECT feature_id, unnest(rings) AS r, generate_subscripts(rings, 1) AS ring_no,
                 unnest([i FOR i IN range(len(stored))
                         IF len(list_distinct(stored[i + 1])) >= 3])::INT AS stood_at
          FROM shapes WHERE rings IS NOT NULL)),
holders AS (
    SELECT h.feature_id, h.stood_at, s.stood_at AS shell, -s.signed_area AS size
    FROM (FROM each_ring WHERE signed_area > 0) h
    JOIN (SELECT * EXCLUDE (x, y) FROM each_ring JOIN {edges_sql("shapes")} USING (feature_id, ring_no)
          WHERE signed_area < 0) s USING (feature_id)
    GROUP BY 1, 2, 3, 4 HAVING sum({WINDING}) != 0)
SELECT feature_id, stood_at AS ring_no, count(shell) > 0 AS is_hole,
       coalesce(first(shell ORDER BY size, shell), stood_at) AS shell_ring_no,
       n_vertices, abs(signed_area) AS area
FROM each_ring LEFT JOIN holders USING (feature_id, stood_at)
GROUP BY feature_id, stood_at, n_vertices, signed_area"""

_ORIENTATION = "sign(({0}.x2 - {0}.x1) * ({1}.y{2} - {0}.y1) - ({0}.y2 - {0}.y1) * ({1}.x{2} - {0}.x1))"

VALIDATE_LAYER = f"""
WITH {_SHAPES_CTE},
sides AS {edges_sql("shapes")},
as_stored AS (SELECT feature_id, unnest(stored) AS r FROM shapes WHERE rings IS NOT NULL),
found(feature_id, problem) AS (
    SELECT feature_id, 'repeated_row' FROM parcels GROUP BY 1 HAVING count(*) > 1
    UNION SELECT feature_id, 'no_label' FROM shapes WHERE label IS NULL
    UNION SELECT feature_id, 'unknown_class' FROM shapes
          ANTI JOIN land_classes ON label = class_code WHERE label IS NOT NULL
    UNION SELECT feature_id, 'unsound' FROM shapes WHERE rings IS NULL
    UNION SELECT feature_id, 'short_ring' FROM as_stored WHERE len(list_distinct(r)) < 3
    UNION SELECT feature_id, 'open_ring' FROM as_stored
          WHERE len(list_distinct(r)) >= 3 AND r[1] != r[-1]
    UNION SELECT feature_id, 'repeated_point' FROM sides WHERE x1 = x2 AND y1 = y2
    UNION SELECT feature_id, 'no_shell' FROM shapes
          WHERE list_min([{RING_AREA} FOR r IN rings]) >= 0
    UNION SELECT feature_id, 'self_crossing' FROM sides a JOIN sides b USING (feature_id, ring_no)
          WHERE {_ORIENTATION.format("a", "b", 1)} * {_ORIENTATION.format("a", "b", 2)} < 0
            AND {_ORIENTATION.format("b", "a", 1)} * {_ORIENTATION.format("b", "a", 2)} < 0)
SELECT feature_id, problem, source_id FROM found JOIN shapes USING (feature_id)"""

EXPORT_EXTENT_SHARDS = f"""
SELECT source_id, {LABEL} AS label, len(rings)::INT AS n_parts, n_vertices,
       list_sum([abs({RING_AREA}) FOR r IN rings]) AS solid_area, xmin, ymin, xmax, ymax
FROM {geometry_metrics_sql("parcels")} WHERE label IS NOT NULL AND {IN_STUDY_AREA}"""

APPLY_LAYER_EDITS = f"""
WITH {EDITED_LAYER_CTE}
SELECT feature_id, source_id, dlbm, n_vertices, area, slope, last_edit_id
FROM {geometry_metrics_sql("edited_layer")}"""

RESHARD_BY_LOCATION = f"""
WITH {FEATURES_CTE},
keyed AS (
    SELECT feature_id,
           array_to_string([((tx >> b) & 1) + 2 * ((ty >> b) & 1)
                            FOR b IN range(18, -1, -1)], '') AS quadkey
    FROM (SELECT feature_id, floor(((xmin + xmax) / 2 + 180) / (360 / pow(2, 19)))::BIGINT AS tx,
                 floor((90 - (ymin + ymax) / 2) / (360 / pow(2, 19)))::BIGINT AS ty
          FROM features))
SELECT *, (row_number() OVER (ORDER BY quadkey, feature_id) - 1) // 200 AS shard_no FROM keyed"""
