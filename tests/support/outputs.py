"""Helpers for reading and inspecting job outputs."""

from collections.abc import Iterable
from pathlib import Path

from landloom.sources.folders import FILE_SET
from tests.support import codecs
from tests.support.shapes import CELL_SIZE


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_published_folder(store) -> Path:
    """Return the folder containing the shapefiles or images published by a job."""
    return local(store.path(FILE_SET))


def collect_cells(raster_df) -> dict[tuple[int, int], int]:
    """Collect patches into a cell-to-class mapping, asserting that no cell is duplicated."""
    cells = [
        ((row.px * 8 + bit % 8, row.py * 8 + bit // 8), row.class_code)
        for row in raster_df.collect()
        for bit in range(64)
        if row.mask >> bit & 1
    ]
    assert len(dict(cells)) == len(cells)
    return dict(cells)


def read_geotiff_cells(
    paths: Iterable[Path], cell_size: float = CELL_SIZE
) -> dict[tuple[int, int], int]:
    """Read GeoTIFFs into a cell-to-class mapping, asserting that they are grid-aligned."""
    cells = {}
    for path in paths:
        image = codecs.read_tiff(path.read_bytes())
        left, top = (image["corner"][0] + 180) / cell_size, (
            90 - image["corner"][1]
        ) / cell_size
        assert (image["size"], image["srid"]) == (cell_size, 4610)
        assert abs(left - round(left)) < 1e-6 and abs(top - round(top)) < 1e-6
        cells |= {
            (round(left) + x, round(top) + y): code
            for (x, y), code in image["pixels"].items()
        }
    return cells


def snapshot_files(folder: Path, pattern: str = "*") -> dict[str, tuple[int, bytes]]:
    """Map each matching file name to its modification time and contents."""
    return {
        p.name: (p.stat().st_mtime_ns, p.read_bytes())
        for p in folder.glob(pattern)
        if p.is_file()
    }


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, which is final once the DataFrame has been collected."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
