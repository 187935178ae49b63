"""Tests for jobs that write shapefiles or process a folder of shapefiles on disk."""

from collections import Counter
from itertools import product

import pytest

from landloom import Grid
from landloom.formats.shapefile import ShpReader
from landloom.operators import patches, records
from landloom.plans import export, imagery, shards
from landloom.sources import images, shapefiles
from tests.support import codecs, made_up, shapes
from tests.support.brute_force import parse_line
from tests.support.made_up import HOME, cell_to_point, make_parcel, square
from tests.support.outputs import (
    read_geotiff_cells,
    get_published_folder,
    snapshot_files,
    local,
)


@pytest.fixture
def shard_folder(tmp_path):
    return made_up.write_folder(made_up.shard_files(), tmp_path / "shards")


def read_exported_rows(folder):
    for shp in sorted(folder.glob("*.shp")):
        source_id = int(shp.name.removeprefix("source_").partition(".")[0])
        fields = codecs.read_dbf(shp.with_suffix(".dbf").read_bytes())
        for feature_id, label, rings in zip(
            fields["FEATURE_ID"],
            fields["DLBM"],
            codecs.read_shp(shp.read_bytes())[1],
            strict=True,
        ):
            yield source_id, int(feature_id), int(label), rings


@pytest.mark.parametrize("limit", [shapefiles.MAX_FILE_BYTES, 25_000])
def test_export_writes_exactly_the_valid_rows_with_clockwise_rings(
    table, expected, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(shapefiles, "MAX_FILE_BYTES", limit)
    report = export.export_layer(table("parcels"), str(tmp_path))

    valid_rows = expected["odd"].valid_rows
    folder = get_published_folder(report)
    rows_in_file_order = sorted(read_exported_rows(folder), key=lambda row: row[0])
    assert rows_in_file_order == sorted(
        (*row[:3], shapes.orient_clockwise(row[3])) for row in valid_rows
    )
    file_sizes = {path.name: path.stat().st_size for path in folder.glob("*.shp")}
    assert {row.path for row in report.read("files").collect()} == file_sizes.keys()
    assert max(file_sizes.values()) <= limit
    assert any(name.startswith("source_1.v") for name in file_sizes) == (
        limit == 25_000
    )
    reason_counts = Counter(row.reason for row in report.read("quarantine").collect())
    assert reason_counts.keys() == {
        "unsound",
        "no_label",
    } and reason_counts.total() == len(made_up.parcels()) - len(valid_rows)


def test_rerun_repairs_incomplete_shards_without_adding_files(table, tmp_path):
    folder = get_published_folder(export.export_layer(table("parcels"), str(tmp_path)))
    before = snapshot_files(folder)
    (folder / "source_1.shp").write_bytes(b"")
    export.export_layer(table("parcels").repartition(5), str(tmp_path))

    after = snapshot_files(folder)
    assert after.pop("source_1.shp")[1] == before.pop("source_1.shp")[1]
    assert after == before and {path.parent for path in tmp_path.rglob("*.shp")} == {
        folder
    }


def test_rerun_with_different_input_publishes_no_stale_files(spark, table, tmp_path):
    rows = [
        make_parcel(1, "7", [square(0, 0, 4)], 1),
        make_parcel(2, "7", [square(50, 0, 4)], 2),
    ]
    for input_rows in (rows, rows[:1]):
        report = export.export_layer(table("parcels", input_rows), str(tmp_path))
    assert [row[:2] for row in read_exported_rows(get_published_folder(report))] == [
        (1, 1)
    ]
    shards_df = shapefiles.find_shards(spark, str(tmp_path))
    assert shards_df.select("path").collect() == [("source_1.shp",)]


def test_large_source_is_exported_as_one_file_sorted_by_id(spark, tmp_path):
    points_sql = "transform(sequence(0, 1000), i -> array(cos(i % 1000 / 160), -sin(i % 1000 / 160)))"
    parcels_df = spark.range(4500).selectExpr(
        "id * 7 % 4500 AS feature_id",
        "1L AS source_id",
        "'7' AS dlbm",
        f"struct(array({points_sql}) AS rings) AS geom",
    )
    (shp,) = get_published_folder(export.export_layer(parcels_df, str(tmp_path))).glob(
        "*.shp"
    )
    assert (
        shp.stat().st_size > 64 << 20 and len(ShpReader.parse(shp.read_bytes())) == 4500
    )
    ids = codecs.read_dbf(shp.with_suffix(".dbf").read_bytes())["FEATURE_ID"]
    assert ids == list(map(str, range(4500)))


def test_duplicate_features_are_split_at_file_size_limit(table, tmp_path, monkeypatch):
    monkeypatch.setattr(shapefiles, "MAX_FILE_BYTES", 70_000)
    duplicates_df = table("parcels", [make_parcel(1, "7", [square(0, 0, 4)])] * 2000)
    record_counts = [
        row.n_records
        for row in export.export_layer(duplicates_df, str(tmp_path))
        .read("files")
        .collect()
    ]
    assert (
        len(record_counts) == 4
        and sum(record_counts) == 2000
        and max(record_counts) < 600
    )


def test_splitting_at_file_size_limits_preserves_cells(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(shapefiles, "MAX_FILE_BYTES", 1000)
    monkeypatch.setattr(images, "MAX_FILE_BYTES", 1024)
    squares = [(i, 1 + 9 * (i % 7 == 0), 3 * i, i % 5) for i in range(30)]
    rows = [
        make_parcel(i, str(i), [square(u, v, 20)], source_id)
        for i, source_id, u, v in squares
    ]
    export.export_layer(table("parcels", rows), f"{tmp_path}/shards")
    converted = shards.convert_shards(spark, f"{tmp_path}/shards", f"{tmp_path}/images")
    merged = imagery.merge_images(spark, f"{tmp_path}/images", str(tmp_path), "land")

    assert converted.read("files").count() > converted.read("shards").count() > 2
    assert read_geotiff_cells(local(merged.path("image")).glob("*.tif")) == {
        (HOME[0] + u + dx, HOME[1] + v + dy): i
        for i, _, u, v in sorted(squares, key=lambda row: row[1])
        for dx, dy in product(range(20), repeat=2)
    }


def test_strict_mode_validates_only_codes_inside_extent(table, tmp_path):
    parcels_df = table(
        "parcels",
        [
            make_parcel(1, "7", [square(0, 0, 4)]),
            make_parcel(2, "n/a", [square(50, 0, 4)]),
            make_parcel(3, "7", None),
        ],
    )
    with pytest.raises(ValueError, match="feature 2 has the class code 'n/a'"):
        export.export_layer(parcels_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    report = export.export_layer(
        parcels_df,
        str(tmp_path),
        (*cell_to_point(0, 9), *cell_to_point(9, 0)),
        strict=True,
    )
    assert [row[1] for row in read_exported_rows(get_published_folder(report))] == [1]
    assert report.read("quarantine").select("feature_id", "reason").collect() == [
        (3, "unsound")
    ]


def test_ingest_preserves_geometry_and_quarantined_text(table, tmp_path):
    output_store = export.ingest_features(table("feature_lines"), str(tmp_path))
    bodies = {line_id: body for line_id, _, body in made_up.feature_lines()}
    for row in output_store.read("layer").collect():
        assert (
            shapes.get_valid_rings(row.geom.rings)
            == parse_line(bodies.pop(row.line_id))[3]
        )
    assert {
        row.line_id: row.body for row in output_store.read("quarantine").collect()
    } == bodies


def test_declare_srid_is_idempotent(spark, expected, shard_folder, tmp_path):
    output_dir = tmp_path / "declared"
    first_snapshot = snapshot_files(
        get_published_folder(shards.declare_srid(spark, shard_folder, str(output_dir)))
    )
    report = shards.declare_srid(spark, str(output_dir), str(output_dir))

    assert (
        first_snapshot
        and snapshot_files(get_published_folder(report)) == first_snapshot
    )
    assert all(row.had_prj for row in report.read("files").collect())
    for name, (_, content) in first_snapshot.items():
        assert (
            b'"4610"' in content
            if name.endswith(".prj")
            else content == expected["odd"].shard_files[name]
        )


def test_each_shard_is_converted_to_image_with_same_stem(
    spark, expected, shard_folder, tmp_path
):
    output_dir = get_published_folder(
        shards.convert_shards(spark, shard_folder, f"{tmp_path}/images")
    )
    # Simulate a corrupt image that the rerun must overwrite.
    (output_dir / "main.tif").write_bytes(b"an older image")
    report = shards.convert_shards(spark, shard_folder, f"{tmp_path}/images")

    expected_images = {
        path[:-3] + "tif": cells
        for path, cells in expected["odd"].shard_rasters.items()
        if cells
    }
    assert {
        name: read_geotiff_cells([output_dir / name])
        for name in snapshot_files(output_dir)
    } == expected_images
    expected_errors = {
        path: result
        for path, result in expected["odd"].shards.items()
        if isinstance(result, str)
    }
    assert {
        row.path: row.reason for row in report.read("shards").collect() if row.reason
    } == expected_errors
    invalid_keys = {
        record[:2] for record in expected["odd"].records if None in record[4:]
    }
    assert {
        (row.path, row.record_no) for row in report.read("skipped").collect()
    } == invalid_keys


def test_spatial_outlier_does_not_split_image_or_change_merge_order(
    spark, table, tmp_path
):
    bottom_geometries = [[square(0, 0, 10)], [square(-90_000, -90_000, 1)]]
    top_geometries = [[square(0, 0, 10)]]
    contents = {
        "a.shp": codecs.encode_shp(bottom_geometries),
        "a.dbf": codecs.encode_dbf(DLBM=["1", "1"]),
        "a1.shp": codecs.encode_shp(top_geometries),
        "a1.dbf": codecs.encode_dbf(DLBM=["2"]),
    }
    files_df = table(
        "shard_files", [(path, None, content) for path, content in contents.items()]
    )
    output_files = snapshot_files(
        get_published_folder(
            shards.convert_shards(spark, files_df, f"{tmp_path}/images")
        )
    )
    assert (
        output_files.keys() == {"a.tif", "a1.tif"}
        and len(output_files["a.tif"][1]) < 2_000_000
    )

    merged = imagery.merge_images(spark, f"{tmp_path}/images", str(tmp_path), "land")
    assert dict(merged.read("attribute_table").collect()) == {1: 1, 2: 100}


def test_image_is_streamed_across_multiple_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    cells = {
        (n * 37 % 90 + 300_000 * (n == 5), n % 43 - 9): n % 4
        for n in range(600)
        if n % 43 != 20
    }
    cells_df = session.createDataFrame(
        [(*c, code) for c, code in cells.items()], "cx long, cy long, class_code long"
    )
    images.write_images(
        patches.pack(cells_df).selectExpr("*", "'a' AS stem"), str(tmp_path), Grid()
    )
    assert read_geotiff_cells([tmp_path / "a.tif"]) == cells


def make_shard_table(table, **overrides_by_stem):
    """Build a table of synthetic two-record shards, adding or overriding files per shard."""
    default_files = {
        "shp": codecs.encode_shp([[square(0, 0, 2)], None]),
        "dbf": codecs.encode_dbf(DLBM=["1", ""]),
    }
    contents = {
        f"{stem}.{extension}": data
        for stem, overrides in overrides_by_stem.items()
        for extension, data in (default_files | overrides).items()
    }
    return table(
        "shard_files", [(path, None, content) for path, content in contents.items()]
    )


def test_merge_accepts_only_shards_with_matching_or_undeclared_crs(
    spark, table, tmp_path
):
    wkt = shapefiles.WELL_KNOWN_TEXT[4610]
    prj_cases = [
        ("matching", wkt),
        ("matching", f" {wkt.lower().replace('[', ' ( ').replace(']', ')')}\n"),
        (
            "matching",
            wkt.replace("298.257", "2.98257E2").replace("Xian 1980", 'a ""b"" ], c'),
        ),
        ("foreign", shapefiles.WELL_KNOWN_TEXT[4326]),
        ("foreign", wkt.replace('"Greenwich",0', '"Paris",2.3')),
        ("projected", f' projcs["zone",{wkt}'),
        *(
            ("malformed", text)
            for text in ("", wkt[:-1], wkt * 2, wkt.replace("PRIMEM", "OTHER"))
        ),
        ("malformed", wkt.replace("6378140", '"6378140"')),
        ("malformed", wkt.replace("Xian", "Xián")),
    ]
    prj_files = {
        str(i): {"prj": text.encode("latin-1")} for i, (_, text) in enumerate(prj_cases)
    }
    files_df = make_shard_table(table, bare={}, cut={"dbf": b""}, **prj_files)
    merged = shards.merge_shards_matching_srid(spark, files_df, str(tmp_path))

    crs_statuses = {f"{i}.shp": status for i, (status, _) in enumerate(prj_cases)} | {
        "bare.shp": "undeclared"
    }
    assert {
        row.path: row.fit for row in merged.read("shards").collect()
    } == crs_statuses
    rejected = {
        path: status
        for path, status in crs_statuses.items()
        if status not in ("matching", "undeclared")
    }
    assert dict(merged.read("refused").collect()) == rejected | {"cut.shp": "bad_dbf"}
    accepted_counts = Counter(merged.read("layer").select("path", "srid").collect())
    assert accepted_counts == {
        (path, 4610): 2 for path in crs_statuses.keys() - rejected.keys()
    }


def test_merge_preserves_all_fields_with_their_types_and_encodings(
    spark, table, tmp_path
):
    fields_a = (
        ("AREA", "N", [b"  1.50", b"***"]),
        ("CODE", "N", [b"007", b""]),
        ("AREA", "C", [b"x"] * 2),
    )
    fields_b = ("CODE", "C", ["耕地".encode("gbk"), b"\xff"]), (
        "area",
        "F",
        [b"-2e1", b"NaN"],
    )
    files_df = make_shard_table(
        table,
        a={"dbf": codecs.encode_typed_dbf(*fields_a)},
        b={"dbf": codecs.encode_typed_dbf(*fields_b), "cpg": b"ANSI 936\r\n"},
        empty={
            "shp": codecs.encode_shp([]),
            "dbf": codecs.encode_dbf(**{"PATH": [], "a.`b": []}),
        },
        uneven={"dbf": codecs.encode_dbf(OTHER=["1"])},
    )
    merged = shards.merge_with_all_fields(spark, files_df, output_folder=str(tmp_path))

    attributes_df = merged.read("records").drop("geom")
    assert attributes_df.columns == [
        "path",
        "record_no",
        "AREA",
        "CODE",
        "PATH_",
        "a.`b",
        "area_",
    ]
    assert sorted(attributes_df.collect()) == [
        ("a.shp", 1, 1.5, "007", None, None, None),
        ("a.shp", 2, None, None, None, None, None),
        ("b.shp", 1, None, "耕地", None, None, -20.0),
        ("b.shp", 2, None, None, None, None, None),
    ]
    assert merged.read("refused").collect() == [("uneven.shp", "count_mismatch")]
    unpivoted_df = records.unpivot_fields(
        merged.read("records"), merged.read("fields").collect()
    )
    assert unpivoted_df.count() == 20


def test_merge_does_not_read_its_own_output(spark, expected, shard_folder):
    for _ in range(2):
        merged = shards.merge_shards(spark, shard_folder, "target.shp")
        assert merged.read("records").count() == len(expected["odd"].records)
    assert merged.read("audit").count() == len(expected["odd"].shards)
