"""Test file formats against independent readers and deliberately corrupted input."""

import contextlib
import io
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.formats import geotiff, png, shapefile
from landloom.formats.errors import DecodeError
from landloom.kernels.ragged import Rings
from tests.support import codecs
from tests.support.made_up import square

SHP = codecs.encode_shp([[square(0, 0, 4), square(1, 1, 1)], None])
DBF = codecs.encode_dbf(DLBM=["011", ""])
TIFF = codecs.encode_tiff([[1, 2], [3, 255]], (106.0, 33.0), 0.5)

byte_mutations = st.lists(
    st.tuples(st.integers(0, 400), st.integers(0, 255)), min_size=1, max_size=3
)


def corrupt_bytes(content, mutations):
    corrupted = bytearray(content)
    for offset, value in mutations:
        corrupted[offset % len(corrupted)] = value
    return bytes(corrupted)


def make_two_record_shapefile(**fields):
    """Write two records one at a time and return the .shp, .shx and .dbf contents."""
    x, y = np.array([[0, 0, 4, 1, 1, 2, 7, 7, 9], [0, 4, 4, 2, 3, 3, -1, 5, 5]], float)
    records = shapefile.encode_records(
        Rings(x, y, np.array([3, 3, 3]), np.array([0, 0, 1]))
    )
    streams = [io.BytesIO() for _ in range(3)]
    writer = shapefile.ShapefileWriter(*streams)
    writer.start(list(fields), 2, sum(map(len, records.to_pylist())), (0, -1, 9, 5))
    for batch in (slice(0, 1), slice(1, 2)):
        writer.add(
            records[batch], *(np.array(values[batch]) for values in fields.values())
        )
    writer.finish()
    return [stream.getvalue() for stream in streams]


def test_shapefile_bytes_follow_the_specification():
    shp, shx, _ = make_two_record_shapefile(DLBM=[1, 2])

    for content in (shp, shx):
        assert struct.unpack(">7i", content[:28]) == (
            9994,
            0,
            0,
            0,
            0,
            0,
            len(content) // 2,
        )
        assert struct.unpack("<2i4d", content[28:68]) == (1000, 5, 0, -1, 9, 5)
    assert struct.unpack(">4i", shx[100:]) == (50, 90, 144, 56)
    assert struct.unpack_from(">2i", shp, 288) == (2, 56)
    assert struct.unpack_from("<i4d", shp, 296) == (5, 7, -1, 9, 5)
    assert codecs.read_shp(shp)[1][0] == [
        [(0, 0), (0, 4), (4, 4), (0, 0)],
        [(1, 2), (1, 3), (2, 3), (1, 2)],
    ]


def test_dbf_attributes_support_full_int64_range():
    *_, content = make_two_record_shapefile(DLBM=[11, -3], ID=[2**63 - 1, -(2**63)])
    assert codecs.read_dbf(content) == {
        "DLBM": ["11", "-3"],
        "ID": [str(2**63 - 1), str(-(2**63))],
    }


@pytest.mark.parametrize(
    "codes",
    [
        [0, 254],
        [255],
        list(range(256)),
        [65535],
        [-1, 255],
        [-(2**31), -(2**31) + 1],
        [2**31],
        [-(2**63), 2**63 - 1],
    ],
)
def test_nodata_value_does_not_collide_with_class_codes(codes):
    dtype, nodata = geotiff.choose_pixel_type(np.array(codes))
    pixels = np.full((301, 257), nodata, dtype)
    pixels[300, : len(codes)] = codes
    content = geotiff.encode(geotiff.Image(pixels, 106.5, 33.25, 0.125, nodata, 4610))

    assert codecs.read_tiff(content) == {
        "size": 0.125,
        "shape": (257, 301),
        "corner": (106.5, 33.25),
        "srid": 4610,
        "pixels": {(i, 300): code for i, code in enumerate(codes)},
    }
    decoded = geotiff.decode(content)
    assert decoded.nodata == nodata and (decoded.pixels == pixels).all()


def test_geotiff_supports_non_corner_tiepoint():
    content = codecs.encode_tiff(
        [[1]], (0, 0), 0.5, tags={33922: ("d", [2, 4, 0, 10, 20, 0])}
    )
    assert (geotiff.decode(content).west, geotiff.decode(content).north) == (9, 22)


def test_png_round_trip():
    pixels = np.arange(24, dtype=np.uint8).reshape(2, 3, 4)
    assert codecs.read_png(png.encode(pixels))[2, 1] == (20, 21, 22)
    assert (png.decode(png.encode(pixels)) == pixels).all()


def test_truncated_files_raise_decode_error():
    cases = (
        (SHP, shapefile.ShpReader.parse),
        (DBF, shapefile.DbfReader.parse),
        (TIFF, geotiff.decode),
    )
    for content, decode in cases:
        for length in range(len(content)):
            with pytest.raises(DecodeError):
                decode(content[:length])


@settings(max_examples=1500)
@given(byte_mutations)
def test_corrupt_files_either_decode_or_raise_decode_error(mutations):
    with contextlib.suppress(DecodeError):
        shapefile.ShpReader.parse(corrupt_bytes(SHP, mutations)).geometries(
            slice(None)
        ).validate(full=True)
    with contextlib.suppress(DecodeError):
        shapefile.DbfReader.parse(corrupt_bytes(DBF, mutations)).texts(
            "DLBM", slice(None)
        )
    with contextlib.suppress(DecodeError):
        image = geotiff.decode(corrupt_bytes(TIFF, mutations))
        image.has_data(image.pixels)
