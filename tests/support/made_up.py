"""Small edge-case test tables. All data, including the corrupt files and text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.sources.tables import SCHEMAS
from tests.support.codecs import encode_dbf, encode_shp, encode_tiff
from tests.support.shapes import CELL_SIZE

NAN, INF = math.nan, math.inf

# Origin cell of the synthetic data, inside the study area and just northwest of a block corner.
HOME = (6515 * 256 - 30, 1281 * 256 - 30)


def cell_to_point(u: float, v: float) -> list[float]:
    """Return the point `u` cells east and `v` cells south of the test data origin."""
    return [-180 + (HOME[0] + u) * CELL_SIZE, 90 - (HOME[1] + v) * CELL_SIZE]


def ring(*corners: tuple) -> list:
    return [cell_to_point(*corner) for corner in (*corners, corners[0])]


def square(u: float, v: float, width: float, height: float | None = None) -> list:
    """Build a clockwise rectangular ring."""
    right, bottom = u + width, v + (height or width)
    return ring((u, v), (right, v), (right, bottom), (u, bottom))


def make_random_ring(
    rng: random.Random, u: float, v: float, radius: float, n_points: int
) -> list:
    """Build a clockwise ring with a randomized radius at each vertex."""
    polar = (
        (radius * rng.uniform(0.7, 1), 2 * math.pi * i / n_points)
        for i in range(n_points)
    )
    return ring(
        *((u + r * math.cos(angle), v + r * math.sin(angle)) for r, angle in polar)
    )


def make_timestamp(number: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=number)


def make_parcel(
    feature_id: int, code: str | None, rings: list | None, source_id: int = 1
) -> tuple:
    return (
        feature_id,
        source_id,
        code,
        rings if rings is None else {"rings": rings},
        1.5,
        0.5,
        None,
        None,
    )


def edit(
    edit_id: int,
    feature_id: int,
    op: str,
    code,
    rings,
    edited_day: float,
    received_day: float | None = None,
) -> tuple:
    return (
        edit_id,
        feature_id,
        9,
        op,
        code,
        make_parcel(0, code, rings)[3],
        make_timestamp(edited_day),
        make_timestamp(received_day or edited_day),
    )


CODES = [
    *("011", "013", " 12 ", "+7", "-3", "000", "\t31\r\n", "999999999", "255", "65535"),
    *(
        None,
        "",
        " ",
        "1.5",
        "1e2",
        "1234567890",
        "1_0",
        "１２",
        "12 ",
        " 12",
        "-",
        "+-1",
    ),
]


def make_valid_geometries() -> list[list]:
    rng = random.Random(1)
    return [
        [square(0, 0, 12), square(3, 3, 6)[::-1]],
        [square(3, 3, 6)],
        [square(23, 3, 4)[::-1], square(20, 0, 12)],
        [
            square(20, 20, 20),
            square(22, 22, 16)[::-1],
            square(25, 25, 10),
            square(28, 28, 4)[::-1],
        ],
        [square(0, 20, 6)[::-1]],
        [square(0, 30, 6), square(10, 30, 3)[::-1]],
        [square(0, 40, 5), square(8, 40, 5)[::-1]],
        [square(44, 0, 8), square(44, 0, 8), square(46, 2, 2)[::-1]],
        [
            square(44, 10, 6)[:-1],
            [],
            [cell_to_point(1, 1)],
            [
                cell_to_point(1, 1),
                cell_to_point(2, 2),
                cell_to_point(1, 1),
                cell_to_point(2, 2),
            ],
        ],
        [
            [
                cell_to_point(44, 20),
                cell_to_point(44, 20),
                *square(44, 20, 5),
                cell_to_point(44, 20),
            ]
        ],
        [ring((44, 30), (52.2, 38.7), (52.9, 30), (44, 36.1))],
        [ring((60, 1), (66.1, 19.2), (50.7, 7.8), (69.3, 8.1), (54.2, 19.3))],
        [ring((0, 50), (4, 50), (9, 50))],
        [square(10.1, 50, 0.3, 9)],
        [ring((20, 50), (26.3, 50), (26.3, 56.1))],
        [ring((20, 50), (26.3, 56.1), (20, 56.1))],
        [ring((30, 50), (36, 50), (36, 56), (33.1, 50), (30, 56))],
        [square(-40, -40, 3), square(300, 200, 3)],
        [[[-180.0, 90.0], [-179.999, 90.0], [-179.999, 89.9991], [-180.0, 89.9991]]],
        [[[179.999, -89.9991], [179.9999, -89.9991], [179.9999, -89.9999]]],
        [[[-0.0, 0.0], [0.001, -0.0], [0.0011, -0.001], [-0.001, -0.0012], [0.0, 0.0]]],
        [
            make_random_ring(rng, 100, 30, 14, 1100),
            make_random_ring(rng, 100, 30, 3, 9)[::-1],
        ],
        *(
            [
                make_random_ring(
                    rng, rng.uniform(0, 70), rng.uniform(60, 90), rng.uniform(1, 9), 24
                )
            ]
            for _ in range(60)
        ),
        *([square(80 + 4 * i, 60, 4)] for i in (0, 1, 2, 2, 2, 3)),
    ]


UNSOUND = [
    [[cell_to_point(0, 0), cell_to_point(1, 1)]],
    [[[y, x] for x, y in square(0, 0, 4)]],
    [square(0, 0, 4), [[180.0, 0.0]]],
    [[*square(0, 0, 4), [0.0, -90.0]]],
    [[*square(0, 0, 4), [NAN, 1.0]]],
    [[*square(0, 0, 4), [1.0, -INF]]],
]
MALFORMED = [
    [],
    [None, square(0, 0, 4)],
    [[*square(0, 0, 4), None]],
    [[*square(0, 0, 4), [1.0]]],
    [[*square(0, 0, 4), [1.0, None]]],
]


def parcels() -> list[tuple]:
    rng = random.Random(2)
    valid_geometries = make_valid_geometries()
    rows = [
        make_parcel(
            i, CODES[i % 10 if i < 80 else 0], rings, rng.choice((1, 1, 2, 10, -4))
        )
        for i, rings in enumerate(valid_geometries)
    ]
    rows += [
        make_parcel(200 + i, code, [square(60 + i, 40, 3)], 2)
        for i, code in enumerate(CODES)
    ]
    rows += [
        make_parcel(300 + i, "011", rings, 77)
        for i, rings in enumerate([None, *UNSOUND, *MALFORMED])
    ]
    rows += [
        make_parcel(-5, "013", [[[*point, 250.0, None] for point in square(5, 14, 4)]]),
        make_parcel(2**62, "013", [square(9, 14, 4)], 2**40),
        (400, 1, "011", {"rings": None}, NAN, INF, None, "x" * 2000),
    ]
    return rows + rows[:3] + rows[:1] + rows[-6:]


def parcel_edits() -> list[tuple]:
    rows = [
        edit(1, 0, "update", "021", [square(1, 1, 5)], 2),
        edit(2, 0, "update", "022", [square(2, 2, 5)], 1, 9),
        edit(3, 3, "delete", None, None, 3),
        edit(4, 3, "update", "011", [square(20, 20, 30)], 2, 8),
        edit(5, 2, "delete", None, None, 1),
        edit(6, 2, "add", "043", [square(20, 0, 50, 4)], 1, 1 + 1 / 24),
        edit(
            7,
            500,
            "update",
            "011",
            [make_random_ring(random.Random(3), 600, 40, 6, 1010)],
            4,
        ),
        edit(8, 501, "delete", None, None, 4),
        edit(9, 21, "update", "oops", [square(0, 0, 9)], 5),
        edit(10, 4, "DELETE", "011", None, 5),
        edit(11, 301, "update", "011", [square(70, 70, 9)], 5.9, 6.1),
        edit(12, 5, "delete", "011", [square(0, 30, 6)], 6),
    ]
    return rows + rows[:4]


def feature_lines() -> list[tuple]:
    def make_line(
        number: str = "7",
        code: str = '"011"',
        rings: str = json.dumps([square(0, 0, 4)]),
    ) -> str:
        attributes = f'{{"OBJECTID": {number}, "DLBM": {code}}}'
        return f'{{"attributes": {attributes}, "geometry": {{"rings": {rings}}}}}'

    bodies = [
        *(make_line(code=json.dumps(code)) for code in CODES),
        *(
            make_line(code=code)
            for code in (
                "11",
                "-1.9",
                "1e2",
                "1e9",
                "999999999.5",
                "true",
                "[1]",
                "1e400",
                "NaN",
            )
        ),
        *(
            make_line(number=object_id)
            for object_id in ('"7"', "7.0", "7e0", "null", str(2**63), str(-(2**63)))
        ),
        *(
            make_line(rings=json.dumps(rings))
            for rings in (*make_valid_geometries()[:12], *UNSOUND[:4], *MALFORMED)
        ),
        *(
            make_line(rings=rings)
            for rings in (
                '[[[1,2,"z"],[3,4,{}],[3,2]]]',
                '[[["1",2],[3,4],[3,2]]]',
                "[[1,2]]",
                '""',
                "{}",
            )
        ),
        *(
            None,
            "",
            " ",
            "null",
            "5",
            "{}",
            "{}{}",
            "{},{}",
            f"[{make_line()}]",
            f" {make_line()}\n",
        ),
        *(
            make_line() + " x",
            make_line() + "]",
            make_line()[:-1],
            make_line()[:-30],
            make_line().replace('"', "'"),
            make_line(code="abc"),
        ),
        *(
            make_line().replace(key, key.swapcase())
            for key in ("DLBM", "rings", "attributes")
        ),
        make_line().replace('"attributes":', '"attributes": [1, {}], "other":'),
        make_line(code='"011", "DLBM": "013"'),
        '{"error": {"code": 500}}',
    ]
    rows = [(i, make_timestamp(i % 3 + 0.99), body) for i, body in enumerate(bodies)]
    return [*rows, *rows[:3], (999, make_timestamp(20), "cut off")]


def shard_files() -> list[tuple]:
    valid_geometries = make_valid_geometries()
    shp = encode_shp(valid_geometries[:3])
    dbf = encode_dbf(DLBM=["11", "013", "012"])
    mixed_geometries = [None, [], *UNSOUND, *valid_geometries[:4]]
    shards = {
        "main": (
            encode_shp(valid_geometries[:18] + valid_geometries[21:]),
            encode_dbf(N=["x"] * 85, DLBM=[CODES[i % 10] for i in range(85)]),
        ),
        "_retry of 耕地.v2 %20#": (shp, dbf),
        "twice": (
            encode_shp(valid_geometries[:1] * 2),
            encode_dbf(DLBM=["+11", "011"]),
        ),
        "dirty": (
            encode_shp(mixed_geometries),
            encode_dbf(DLBM=["5"] * 8 + ["", "n/a", "待定", "5"]),
        ),
        "sliver": (encode_shp([valid_geometries[13]]), encode_dbf(DLBM=["5"])),
        "nothing": (encode_shp([]), encode_dbf(DLBM=[])),
        "": (shp, dbf),
        "target": (shp, dbf),
        "old/nested": (shp, dbf),
        "cut": (shp[:-8], dbf),
        "blank": (b"", dbf),
        "overrun": (shp[:104] + b"\x00\x10\x00\x00" + shp[108:], dbf),
        "lines": (encode_shp(valid_geometries[:3], shape_type=3), dbf),
        "cut table": (shp, dbf[:-3]),
        "blank table": (shp, b""),
        "other field": (shp, encode_dbf(KIND=["1", "2", "3"])),
        "uneven": (shp, encode_dbf(DLBM=["1", "2"])),
    }
    files = {
        f"{stem}.{ext}": content
        for stem, pair in shards.items()
        for ext, content in zip(("shp", "dbf"), pair)
    }
    files |= {
        "alone.shp": shp,
        "alone.DBF": dbf,
        "orphan.dbf": dbf,
        "UPPER.SHP": shp,
        "UPPER.dbf": dbf,
    }
    files |= {
        "main.shx": bytes(100),
        "main.prj": b"LOCAL_CS[]",
        "twice.PRJ": b"",
        "main.shp.lock": b"",
        "main.cpg": b"UTF-8",
    }
    return [
        (path, make_timestamp(i * 7 % 11), content)
        for i, (path, content) in enumerate(files.items())
    ]


def raster_files() -> list[tuple]:
    rng = random.Random(4)

    def make_tiff(
        u: float,
        v: float,
        size: float = CELL_SIZE,
        values: tuple = (0, 11, 13, 255),
        **options,
    ) -> bytes:
        return encode_tiff(
            [[rng.choice(values) for _ in range(21)] for _ in range(17)],
            cell_to_point(u, v),
            size,
            **options,
        )

    base_tiff = make_tiff(15.3, 18.8)
    files = {
        "a.tif": base_tiff,
        "z copy.tif": base_tiff,
        "_b.v2.tif": make_tiff(
            20, 20, 2 * CELL_SIZE, (0, 255, 65535), code="H", order=">", nodata=65535
        ),
        "Z.tif": make_tiff(
            25.1,
            25.1,
            CELL_SIZE / 2,
            (-7, 70000, -(2**31)),
            code="i",
            nodata=-(2**31),
            srid=None,
        ),
        "耕地.tif": make_tiff(10.6, 30.2, 4 * CELL_SIZE, nodata=None),
        "\U0001f5fa.tif": make_tiff(
            12.2, 31.9, code="b", values=(-1, -2, 3), nodata=-1
        ),
        "～.tif": make_tiff(13.2, 32.9),
        "all nodata.tif": make_tiff(0, 0, values=(255,)),
        "foreign.tif": make_tiff(0, 0, srid=4490),
        "cut.tif": base_tiff[:200],
        "empty.tif": b"",
        "text.tif": b"copy failed",
        "packed.tif": make_tiff(0, 0, tags={259: ("H", [5])}),
        "colour.tif": make_tiff(0, 0, tags={277: ("H", [3])}),
        "float.tif": make_tiff(0, 0, code="I", tags={339: ("H", [3])}),
        "oblong.tif": make_tiff(
            0, 0, tags={33550: ("d", [CELL_SIZE, 2 * CELL_SIZE, 0])}
        ),
        "nowhere.tif": make_tiff(0, 0, tags={33550: None}),
        "lost strips.tif": make_tiff(0, 0, tags={273: ("I", [10**6] * 17)}),
        **dict.fromkeys(("old/a.tif", "b.TIF", "c.tiff", "a.tif.aux.xml"), base_tiff),
    }
    return [(path, make_timestamp(1), content) for path, content in files.items()]


def raster_cells() -> list[tuple]:
    rng, rows = random.Random(5), []

    def add_random_cells(
        raster_id: int, left: int, top: int, size: int, codes: tuple
    ) -> None:
        for cx in range(left, left + size):
            rows.extend(
                (raster_id, cx, cy, rng.choice(codes))
                for cy in range(top, top + size)
                if rng.random() < 0.9
            )

    add_random_cells(5, *HOME, 50, (11,) * 12 + (13, 13, 0, None))
    add_random_cells(
        2, HOME[0] + 20, HOME[1] + 25, 45, (11, 21, 21, 21, 21, 21, 31, 240)
    )
    add_random_cells(
        9,
        HOME[0] + 24,
        HOME[1] + 24,
        12,
        (0, 255, 65535, -(2**31), -(2**31) + 1, 2**40, None),
    )
    add_random_cells(-3, -12, -12, 24, (-1, -1, -1, -1, 13, 255))
    add_random_cells(7, *HOME, 5, (None,))
    add_random_cells(11, HOME[0] + 50, HOME[1], 8, (43,))
    add_random_cells(12, HOME[0] + 2, HOME[1] + 2, 6, (43,))
    rows += [(4, HOME[0] + i, HOME[1] + 70, 111) for i in range(-300, 700)]
    rows += [
        (6, HOME[0] + 3, HOME[1] + offset, 10**9 + offset % 2)
        for offset in (-1100, 1201)
    ]
    rng.shuffle(rows)
    return rows + rows[:200]


def raster_loads() -> list[tuple]:
    return [
        (5, "a.tif", 4610, make_timestamp(20)),
        (2, "b.tif", None, make_timestamp(1)),
        (12, "b.tif", 4610, make_timestamp(14)),
        (9, "c.tif", 4490, make_timestamp(2)),
        (11, "c.tif", 4610, make_timestamp(15)),
        (-3, "A.tif", 4610, make_timestamp(16)),
        (4, "A.tif", 4610, make_timestamp(16)),
        (7, "a.tif ", 4610, make_timestamp(3)),
        (30, "d.tif", 4610, make_timestamp(17)),
        (20, "d.tif", 4610, make_timestamp(18)),
    ]


def package_files() -> list[tuple]:
    paths = [
        *(
            "a.vtpk",
            "x/a.vtpk",
            "y/z/a.vtpk",
            "A.vtpk",
            "b.v2.vtpk",
            "_c.vtpk",
            ".d.vtpk",
            " .vtpk",
            "耕地.vtpk",
        ),
        *("line\nbreak.vtpk", "e.vtpk.vtpk", "café.vtpk", "café.vtpk"),
        *(
            ".vtpk",
            "x/...vtpk",
            "f.VTPK",
            "g.vtpk\n",
            "h.vtpk.tmp",
            "i.vtpk/log.txt",
            "j.vtpk/.vtpk",
        ),
    ]
    return [
        (path, (None, 0, 5)[i % 3], make_timestamp(i % 2))
        for i, path in enumerate(paths)
    ]


def map_requests() -> list[tuple]:
    rng = random.Random(6)

    def make_extent(u: float, v: float, width: float, height: float) -> tuple:
        return *cell_to_point(u, v + height), *cell_to_point(u + width, v)

    extents = [
        make_extent(
            *(rng.uniform(-40, 90) for _ in "uv"),
            *(rng.expovariate(0.02) for _ in "wh"),
        )
        for _ in range(60)
    ]
    extents += [
        make_extent(0.5, 0.5, 31, 31),
        make_extent(12, 0, 0, 12),
        make_extent(3.5, 3.5, 0, 0),
        make_extent(3.6, 3.6, 0.1, 0.1),
    ]
    extents += [
        make_extent(-500, -2000, 1100, 2075),
        (-180, -90, 180, 90),
        (-1e308, -1e308, 1e308, 1e308),
        (-181, 89.9995, -180, 91),
    ]
    extents += [
        (10, 10, 11, 11),
        (0.0, -0.0, 0.0, 0.0),
        (None,) * 4,
        (1, None, 2, 3),
        (2, 0, 1, 3),
        (0, 0, NAN, 1),
        (-INF, 0, 1, 1),
    ]
    clicks = [cell_to_point(u, v) for u in (0, 3, 5, 9, 12) for v in (0, 3, 5, 9, 12)]
    clicks += [
        (None, None),
        (1, None),
        (180, 0),
        (0, -90),
        (NAN, 0),
        (-180, 90),
        (0.0, -0.0),
        cell_to_point(60, 10),
        cell_to_point(100, 22),
    ]
    clicks += [cell_to_point(rng.uniform(0, 110), rng.uniform(20, 90)) for _ in extents]
    scales = [None, 0, -5, NAN, INF, 1e-300, 1e300, 300, 1100, 4000, 9000, 2e4, 1e6]
    rows = [
        (i, make_timestamp(1), *extent, scales[-i % 13], *clicks[i])
        for i, extent in enumerate(extents + extents[:3])
    ]
    return rows + rows[:5]


def districts() -> list[tuple]:
    boundaries = [
        *make_valid_geometries()[:12],
        [square(-5, -5, 400, 90)],
        None,
        *UNSOUND[:2],
        *MALFORMED[:2],
    ]
    return [
        (i, ("north", None, "south")[i % 3], make_parcel(i, None, rings)[3])
        for i, rings in enumerate(boundaries)
    ]


def land_classes() -> list[tuple]:
    return [
        (11, "field", "crops", "#ecd678"),
        (13, "dry field", "crops", "#ABCDEF"),
        (21, "orchard", "Crops ", "#12345"),
        (31, "wood", None, "#00ff00\n"),
        (43, "grass", "other", None),
        (111, "river", "water", "#000000"),
        (131, "snow", "bare", "#ffffff"),
    ]


TABLES = (
    parcels,
    parcel_edits,
    feature_lines,
    shard_files,
    raster_files,
    raster_cells,
    raster_loads,
    package_files,
    map_requests,
    districts,
    land_classes,
)


def write_rows(rows: list[tuple], table: str, path: str) -> None:
    """Write rows to Parquet using the schema of the given input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_folder(files: list[tuple], folder: Path) -> str:
    """Write (path, modified_at, content) rows as files under `folder`."""
    for path, _, content in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)
