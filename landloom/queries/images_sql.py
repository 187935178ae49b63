"""DuckDB SQL reference queries for `landloom.queries.images`."""

from landloom.queries.inputs_sql import CELL, MOSAIC_CTE, downsample_sql

_PIXELS_CTE = f"pixels AS {downsample_sql('mosaic', 'range(4)')}"

STAGE_IMAGE_SERVICE = f"""
WITH {MOSAIC_CTE}, {_PIXELS_CTE}
SELECT level, pixel_size, count(*) AS n_pixels, sum(class_code)::BIGINT AS code_sum,
       max(cx) - min(cx) + 1 AS n_cols, max(cy) - min(cy) + 1 AS n_rows,
       -180 + min(cx) * pixel_size AS xmin, 90 - (max(cy) + 1) * pixel_size AS ymin,
       -180 + (max(cx) + 1) * pixel_size AS xmax, 90 - min(cy) * pixel_size AS ymax,
       'lands,image service' AS tags
FROM (SELECT *, {CELL} * pow(2, level) AS pixel_size FROM pixels) GROUP BY level, pixel_size"""

RENDER_IMAGE_TILES = f"""
WITH {MOSAIC_CTE}, {_PIXELS_CTE}
SELECT level, cx >> 8 AS block_x, cy >> 8 AS block_y, count(*) AS n_opaque,
       sum(('0x' || shown[2:3])::INT)::BIGINT AS red_sum,
       sum(('0x' || shown[4:5])::INT)::BIGINT AS green_sum,
       sum(('0x' || shown[6:7])::INT)::BIGINT AS blue_sum
FROM (SELECT *, if(regexp_full_match(colour, '#[0-9a-fA-F]{{6}}'), colour, '#808080') AS shown
      FROM pixels LEFT JOIN land_classes USING (class_code))
GROUP BY ALL"""
