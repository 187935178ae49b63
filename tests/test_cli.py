"""End-to-end tests that chain CLI commands through the local filesystem."""

import json
from unittest.mock import ANY, Mock

import pytest

from landloom import TileScheme
from landloom.cli import main
from landloom.plans import packages
from landloom.sources.store import Store
from tests.support import codecs
from tests.support.made_up import make_parcel, square
from tests.support.outputs import get_published_folder, local


def test_layer_to_staged_service_end_to_end(spark, table, tmp_path):
    inside, outside = (
        [[[x, 30.0], [x, 31.0], [x + 2, 31.0], [x + 2, 30.0]]] for x in (100.0, 120.0)
    )
    parcels_df = table(
        "parcels", [make_parcel(1, "011", inside), make_parcel(2, "013", outside)]
    )
    parcels_df.withColumnRenamed("dlbm", "kind").write.parquet(f"{tmp_path}/layer")

    for command in (
        "export {0}/layer {0}/shards --field kind --extent 99,29,110,40",
        "convert {0}/shards {0}/images --field KIND --cell-size 0.125",
        "mosaic {0}/images {0}/mosaics land --cell-size 0.125",
        "stage-service {0}/mosaics/land {0}/drafts land",
    ):
        main(command.format(tmp_path).split())

    definition = json.loads(
        (
            local(Store(spark, f"{tmp_path}/drafts/land").path("service")) / "land.json"
        ).read_text()
    )
    assert definition["extent"] == {"xmin": 100, "ymin": 30, "xmax": 102, "ymax": 31}
    assert [level["n_pixels"] for level in definition["levels"]] == [128, 32, 8, 2]


def test_ingested_json_lines_can_be_exported(spark, tmp_path):
    feature = {"attributes": {"DLBM": "011"}, "geometry": {"rings": [square(0, 0, 4)]}}
    (tmp_path / "lines").write_text(f"{json.dumps(feature)}\nnot a feature\n")
    main(["ingest", f"{tmp_path}/lines", f"{tmp_path}/layer"])
    main(["export", f"{tmp_path}/layer", f"{tmp_path}/shards", "--field", "label"])
    shard_folder = get_published_folder(Store(spark, f"{tmp_path}/shards"))
    assert codecs.read_dbf((shard_folder / "source_0.dbf").read_bytes())["LABEL"] == [
        "11"
    ]


def test_package_accepts_custom_tile_scheme(spark, monkeypatch):
    monkeypatch.setattr(packages, "shards_to_package", mock_job := Mock())
    options = "--west 100 --north 40 --root-span 45 --root-scale 4e7 --min-scale 1e7"
    main(["package", "in", "out", *options.split()])
    scheme = TileScheme(min_scale=1e7, root_scale=4e7, west=100, north=40, root_span=45)
    mock_job.assert_called_once_with(ANY, "in", "out", scheme, "DLBM")


def test_inverted_extent_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["export", "layer", "shards", "--extent", "3,0,1,1"])
    assert "--extent" in capsys.readouterr().err
