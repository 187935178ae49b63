"""DuckDB building blocks for the `<area>_sql` modules.

They take the direct way, one row per cell and per pair, so that they share no method with the jobs.
"""

CELL = "0.00017166::DOUBLE"

LABEL = r"""try_cast(
    nullif(regexp_extract(dlbm, '^[ \t\r\n]*([+-]?[0-9]{1,9})[ \t\r\n]*$', 1), '') AS BIGINT)"""

# The signed area in cells of a closed ring `r`, as a fan of triangles.
RING_AREA = f"""(list_sum([(r[i][1] - r[1][1]) * (r[i + 1][2] - r[1][2])
                         - (r[i + 1][1] - r[1][1]) * (r[i][2] - r[1][2])
                         FOR i IN range(1, len(r))]) / 2 / {CELL} / {CELL})"""

IN_STUDY_AREA = (
    "xmin <= 106.3125 AND xmax >= 106.25 AND ymin <= 33.734375 AND ymax >= 33.625"
)


def geometry_metrics_sql(rows: str) -> str:
    """A subquery that adds stored, rings, n_vertices, area and the box to rows with a `geom`."""
    return f"""(
    SELECT *, len(flatten(rings))::INT AS n_vertices,
           abs(list_sum([{RING_AREA} FOR r IN rings])) AS area,
           list_min([p[1] FOR p IN flatten(rings)]) AS xmin,
           list_min([p[2] FOR p IN flatten(rings)]) AS ymin,
           list_max([p[1] FOR p IN flatten(rings)]) AS xmax,
           list_max([p[2] FOR p IN flatten(rings)]) AS ymax
    FROM (
        SELECT *, CASE
            WHEN len([1 FOR r IN stored IF r IS NULL]) = 0 AND len([1 FOR p IN flatten(stored)
                 IF (p[1] >= -180 AND p[1] < 180 AND p[2] > -90 AND p[2] <= 90) IS NOT TRUE]) = 0
            THEN nullif([if(r[1] = r[-1], r, list_append(r, r[1]))
                         FOR r IN stored IF len(list_distinct(r)) >= 3], []) END AS rings
        FROM (SELECT *, [[p[1:2] FOR p IN r] FOR r IN geom.rings] AS stored FROM {rows})))"""


def valid_features_sql(rows: str) -> str:
    """A subquery of the valid features among rows with a `dlbm` and a `geom`, each once."""
    labelled = f"(SELECT DISTINCT ON (feature_id) *, {LABEL} AS label FROM {rows})"
    return f"(FROM {geometry_metrics_sql(labelled)} WHERE label IS NOT NULL AND rings IS NOT NULL)"


def edges_sql(shapes: str, key: str = "feature_id") -> str:
    """A subquery of the directed edges (x1, y1) to (x2, y2) of each key and ring_no."""
    return f"""(
    SELECT {key}, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT {key}, ring_no, unnest(r[:-2]) AS a, unnest(r[2:]) AS b
          FROM (SELECT {key}, unnest(rings) AS r, generate_subscripts(rings, 1) AS ring_no
                FROM {shapes})))"""


# What an edge adds to the winding number of the point (x, y), counted on a ray to the west.
WINDING = """CASE
    WHEN y1 >= y AND y2 < y AND x1 + (y - y1) * (x2 - x1) / (y2 - y1) <= x THEN 1
    WHEN y2 >= y AND y1 < y AND x2 + (y - y2) * (x1 - x2) / (y1 - y2) <= x THEN -1
    ELSE 0 END"""


def covered(shapes: str, key: str = "feature_id", solid: bool = False) -> str:
    """A subquery of the cells of each key, by a ray from the centre of every cell in its box."""
    return f"""(
    SELECT DISTINCT {key}, cx, cy
    FROM (SELECT *, -180 + (cx + 0.5::DOUBLE) * {CELL} AS x, 90 - (cy + 0.5::DOUBLE) * {CELL} AS y
          FROM (SELECT *, unnest(generate_series(floor((90 - greatest(y1, y2)) / {CELL})::BIGINT,
                                                 floor((90 - least(y1, y2)) / {CELL})::BIGINT))
                       AS cy
                FROM {edges_sql(shapes, key)})
          JOIN (SELECT {key}, unnest(generate_series(floor((xmin + 180) / {CELL})::BIGINT,
                                                     floor((xmax + 180) / {CELL})::BIGINT)) AS cx
                FROM {shapes}) USING ({key}))
    GROUP BY {key}, cx, cy {", ring_no" if solid else ""}
    HAVING sum({WINDING}) != 0)"""


def rasterize_sql(features: str, solid: bool = False) -> str:
    """A subquery of the raster of valid features: cx, cy, feature_id and class_code."""
    return f"""(
    SELECT cx, cy, max(feature_id) AS feature_id, arg_max(label, feature_id) AS class_code
    FROM {covered(features, solid=solid)} JOIN {features} USING (feature_id) GROUP BY ALL)"""


def intersecting_tiles_sql(boxes: str, levels: str = "range(20)") -> str:
    """A subquery that pairs each row with every tile (z, tx, ty) that its box reaches."""
    return f"""(
    SELECT *, unnest(generate_series(floor((90 - ymax) / span)::BIGINT,
                                     floor((90 - ymin) / span)::BIGINT)) AS ty
    FROM (SELECT *, unnest(generate_series(floor((xmin + 180) / span)::BIGINT,
                                           floor((xmax + 180) / span)::BIGINT)) AS tx
          FROM (SELECT *, 360 / pow(2, z) AS span
                FROM (SELECT * EXCLUDE (geom, stored, rings), unnest({levels})::INT AS z
                      FROM {boxes}))))"""


def index(features: str) -> str:
    """A subquery of the tile index of valid features."""
    return f"""(
    WITH weights AS (SELECT z, tx, ty, sum(n_vertices)::BIGINT AS weight, count(*) AS n_features
                     FROM {intersecting_tiles_sql(features)} GROUP BY ALL)
    SELECT t.*, t.weight <= 1000 OR t.z = 19 AS is_leaf
    FROM weights t LEFT JOIN weights p ON (p.z, p.tx, p.ty) = (t.z - 1, t.tx // 2, t.ty // 2)
    WHERE t.z = 0 OR p.weight > 1000)"""


def mosaic_sql(cells: str) -> str:
    """A subquery of the mosaic of raster cells: cx, cy, class_code, raster_id and n_rasters."""
    return f"""(
    SELECT cx, cy, arg_max(class_code, raster_id) AS class_code, max(raster_id) AS raster_id,
           count(DISTINCT raster_id) AS n_rasters
    FROM {cells} WHERE class_code IS NOT NULL GROUP BY ALL)"""


def downsample_sql(cells: str, levels: str, key: str = "") -> str:
    """A subquery of each coarse cell's commonest code and n_cells. `key` ends in a comma."""
    return f"""(
    SELECT {key} level, cx, cy, first(class_code ORDER BY votes DESC, class_code) AS class_code,
           sum(votes)::BIGINT AS n_cells
    FROM (SELECT {key} level, cx >> level AS cx, cy >> level AS cy, class_code, count(*) AS votes
          FROM (SELECT *, unnest({levels})::INT AS level FROM {cells}) GROUP BY ALL)
    GROUP BY ALL)"""


FEATURES_CTE = f"features AS {valid_features_sql('parcels')}"
MOSAIC_CTE = f"mosaic AS {mosaic_sql('raster_cells')}"
DATA_CELLS = "(SELECT DISTINCT * FROM raster_cells WHERE class_code IS NOT NULL)"

EDITED_LAYER_CTE = """edited_layer AS (
    SELECT feature_id, coalesce(e.source_id, p.source_id) AS source_id,
           if(edit_id IS NULL, p.dlbm, e.dlbm) AS dlbm, if(edit_id IS NULL, p.geom, e.geom) AS geom,
           slope, edit_id AS last_edit_id
    FROM (SELECT DISTINCT ON (feature_id) * FROM parcels) p
    FULL JOIN (SELECT DISTINCT ON (feature_id) * FROM parcel_edits
               ORDER BY edited_at DESC, edit_id DESC) e USING (feature_id)
    WHERE op IS DISTINCT FROM 'delete')"""

PACKAGES_CTE = r"""packages AS (
    SELECT *, 'vtpk layer: ' || title AS description, 'vtpk' AS tags
    FROM (SELECT *, regexp_extract(path, '([^/]*)\.vtpk$', 1) AS title FROM package_files)
    WHERE regexp_matches(title, '[^.]'))"""
