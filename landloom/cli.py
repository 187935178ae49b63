"""Command-line interface for the batch jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from landloom.model import Extent, Grid, TileScheme
from landloom.plans import derived, imagery, merged_packages, packages, shards
from landloom.plans import export as exports
from landloom.session import build_session
from landloom.sources.layers import read_json_lines, read_layer
from landloom.sources.store import Store

# CLI options for each keyword-only command parameter. Positional parameters are paths or names.
OPTIONS = {
    "field": {
        "--field": {
            "default": "DLBM",
            "help": "the attribute that holds the class code",
        }
    },
    "extent": {
        "--extent": {"type": Extent.of, "help": "only features in xmin,ymin,xmax,ymax"}
    },
    "strict": {
        "--strict": {
            "action": "store_true",
            "help": "fail on a code that is no integer",
        }
    },
    "grid": {
        "--cell-size": {"type": float, "default": Grid.cell_size, "help": "in degrees"}
    },
    "scheme": {
        "--min-scale": {
            "type": float,
            "default": TileScheme.min_scale,
            "help": "coarsest map scale",
        },
        "--max-scale": {
            "type": float,
            "default": TileScheme.max_scale,
            "help": "finest map scale",
        },
        "--root-scale": {
            "type": float,
            "default": TileScheme.root_scale,
            "help": "of level 0",
        },
        "--root-span": {
            "type": float,
            "default": TileScheme.root_span,
            "help": "in degrees",
        },
        "--west": {
            "type": float,
            "default": TileScheme.west,
            "help": "of the tiling's origin",
        },
        "--north": {
            "type": float,
            "default": TileScheme.north,
            "help": "of the tiling's origin",
        },
    },
}


def ingest(
    spark: SparkSession, json_lines: str, output_folder: str, *, field: str
) -> None:
    """Parse JSON features into a layer and quarantine invalid records."""
    exports.ingest_features(read_json_lines(spark, json_lines), output_folder, field)


def export(
    spark: SparkSession,
    layer: str,
    shard_folder: str,
    *,
    extent: Extent | None,
    field: str,
    strict: bool,
    srid: int,
) -> None:
    """Export a layer as one shapefile per source."""
    exports.export_layer(
        read_layer(spark, layer), shard_folder, extent, field, strict, srid
    )


def declare_srid(
    spark: SparkSession, shard_folder: str, output_folder: str, *, field: str, srid: int
) -> None:
    """Copy shapefiles and declare their SRID on the copies."""
    shards.declare_srid(spark, shard_folder, output_folder, srid, field)


def admit_shards(
    spark: SparkSession, shard_folder: str, output_folder: str, *, field: str, srid: int
) -> None:
    """Merge the shapefiles whose declared SRID matches the target SRID into one layer."""
    shards.merge_shards_matching_srid(spark, shard_folder, output_folder, srid, field)


def convert(
    spark: SparkSession, shard_folder: str, image_folder: str, *, field: str, grid: Grid
) -> None:
    """Convert each shapefile to a classified raster."""
    shards.convert_shards(spark, shard_folder, image_folder, field, grid)


def mosaic(
    spark: SparkSession, image_folder: str, output_folder: str, name: str, *, grid: Grid
) -> None:
    """Load images into a mosaic with its catalog, boundary, pyramids and statistics."""
    imagery.create_mosaic(spark, image_folder, output_folder, name, grid)


def merge_images(
    spark: SparkSession, image_folder: str, output_folder: str, name: str, *, grid: Grid
) -> None:
    """Merge images into a single raster with an attribute table."""
    imagery.merge_images(spark, image_folder, output_folder, name, grid)


def stage_service(
    spark: SparkSession, mosaic_folder: str, draft_folder: str, name: str
) -> None:
    """Stage a mosaic as an image service draft."""
    store = Store(spark, mosaic_folder)
    imagery.stage_service(
        store.read("raster"), draft_folder, name, Grid(**store.notes.get("grid", {}))
    )


def merge_shards(
    spark: SparkSession, shard_folder: str, target: str, *, field: str
) -> None:
    """Concatenate a folder's shapefiles into one dataset in the same folder."""
    shards.merge_shards(spark, shard_folder, target, field=field)


def merge_attributes(spark: SparkSession, shard_folder: str, target: str) -> None:
    """Concatenate a folder's shapefiles using the union of their schemas."""
    shards.merge_with_all_fields(spark, shard_folder, target)


def split(
    spark: SparkSession,
    layer: str,
    districts: str,
    output_folder: str,
    *,
    field: str,
    grid: Grid,
) -> None:
    """Split a layer along district boundaries."""
    derived.split_layer(
        read_layer(spark, layer),
        spark.read.parquet(districts),
        output_folder,
        field,
        grid,
    )


def package(
    spark: SparkSession,
    shard_folder: str,
    package_folder: str,
    *,
    field: str,
    scheme: TileScheme,
) -> None:
    """Build a vector tile package from a folder of shapefiles and print its name."""
    print(
        packages.shards_to_package(
            spark, shard_folder, package_folder, scheme, field
        ).name
    )


def merge_packages(
    spark: SparkSession, package_folder: str, output_folder: str, *, scheme: TileScheme
) -> None:
    """Merge a folder's tile packages into a single package."""
    merged_packages.merge_packages(spark, package_folder, output_folder, scheme)


def superseded(spark: SparkSession, output_folder: str) -> None:
    """Print the directories in an output folder that the current version no longer references."""
    print(*Store(spark, output_folder).superseded(), sep="\n")


def manifest(spark: SparkSession, package_folder: str, output_folder: str) -> None:
    """Write a manifest of the packages in a directory tree and their publishing properties."""
    packages.write_manifest(spark, package_folder, output_folder)


def layer_to_image(
    spark: SparkSession,
    layer: str,
    draft_folder: str,
    publish_folder: str,
    name: str,
    *,
    extent: Extent | None,
    field: str,
    grid: Grid,
) -> None:
    """Run the raster pipeline end to end."""
    imagery.layer_to_image(
        read_layer(spark, layer),
        draft_folder,
        publish_folder,
        name,
        extent,
        field,
        grid,
    )


def layer_to_package(
    spark: SparkSession,
    layer: str,
    draft_folder: str,
    package_folder: str,
    *,
    extent: Extent | None,
    field: str,
    scheme: TileScheme,
) -> None:
    """Run the vector pipeline end to end and print the package name."""
    source = read_layer(spark, layer)
    print(
        packages.layer_to_package(
            source, draft_folder, package_folder, extent, field, scheme
        ).name
    )


COMMANDS = (
    ingest,
    export,
    declare_srid,
    admit_shards,
    convert,
    mosaic,
    merge_images,
    stage_service,
    merge_shards,
    merge_attributes,
    split,
    package,
    merge_packages,
    superseded,
    manifest,
    layer_to_image,
    layer_to_package,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="landloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _configure_subparser(
            subparsers.add_parser(
                command.__name__.replace("_", "-"), help=command.__doc__
            ),
            command,
        )
    args = parser.parse_args(argv)
    if "cell_size" in args:
        args.grid = Grid(args.cell_size, args.srid)
    if "min_scale" in args:
        scheme_fields = [
            flag.removeprefix("--").replace("-", "_") for flag in OPTIONS["scheme"]
        ]
        args.scheme = TileScheme(
            **{name: getattr(args, name) for name in (*scheme_fields, "srid")}
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("landloom").setLevel(logging.INFO)
    args.spark = SparkSession.getActiveSession() or build_session()
    args.command(
        **{
            name: getattr(args, name)
            for name in inspect.signature(args.command).parameters
        }
    )


def _configure_subparser(parser: argparse.ArgumentParser, command: Callable) -> None:
    parameters = inspect.signature(command).parameters
    for name, parameter in list(parameters.items())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name)
        for flag, settings in OPTIONS.get(name, {}).items():
            parser.add_argument(flag, **settings)
    if parameters.keys() & {"srid", "grid", "scheme"}:
        parser.add_argument(
            "--srid", type=int, default=Grid.srid, help="the coordinate system"
        )
    parser.set_defaults(command=command)
