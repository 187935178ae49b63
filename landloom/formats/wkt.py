"""Parse geographic coordinate systems from the well-known text (WKT) in a shapefile's .prj."""

from __future__ import annotations

import math
import re
from dataclasses import astuple, dataclass

from landloom.formats.errors import DecodeError

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_VALUE = re.compile(
    rf'\s*(?:"((?:[^"]|"")*)"|({_NUMBER})|([A-Za-z_]\w*)\s*([\[(])?)\s*'
)
_SEPARATOR = re.compile(r"([,\])])\s*")
_CLOSING = {"[": "]", "(": ")"}


@dataclass(frozen=True)
class GeographicCRS:
    """A geographic CRS: name, spheroid, prime meridian longitude and radians per angular unit."""

    name: str
    semi_major: float
    inverse_flattening: float
    prime_meridian: float
    unit: float

    @classmethod
    def parse(cls, content: bytes) -> GeographicCRS:
        """Parse a WKT definition, raising DecodeError if it is 'projected' or 'malformed'."""
        content = content.removeprefix(b"\xef\xbb\xbf")
        if re.match(rb"\s*PROJCS\b", content, re.IGNORECASE):
            raise DecodeError("projected")
        try:
            text = content.decode()
            root, end = _parse_value(text, 0)
            geogcs = _find_members([root], "GEOGCS")
            spheroid = _find_members(_find_members(geogcs, "DATUM"), "SPHEROID")
            meridian = _find_members(geogcs, "PRIMEM")
            unit = _find_members(geogcs, "UNIT")
            params = spheroid[1], spheroid[2], meridian[1], unit[1]
        except (ValueError, IndexError, RecursionError):
            raise DecodeError("malformed") from None
        if end < len(text) or list(map(type, (geogcs[0], *params))) != [
            str,
            *[float] * 4,
        ]:
            raise DecodeError("malformed")
        return cls(geogcs[0], *params)

    def matches(self, other: GeographicCRS) -> bool:
        """Return whether the numeric parameters match within tolerance, ignoring the names."""
        return all(map(math.isclose, astuple(self)[1:], astuple(other)[1:]))


def _find_members(values: list, keyword: str) -> list:
    return [
        value[1] for value in values if isinstance(value, tuple) and value[0] == keyword
    ][0]


def _parse_value(text: str, pos: int) -> tuple[object, int]:
    """Parse a string, number or (keyword, members) node and return it with its end position."""
    if not (match := _VALUE.match(text, pos)):
        raise ValueError("a value is missing")
    (quoted, number, keyword, bracket), pos = match.groups(), match.end()
    if not keyword:
        return float(number) if number else quoted.replace('""', '"'), pos
    members = []
    while bracket:
        member, pos = _parse_value(text, pos)
        members.append(member)
        if not (match := _SEPARATOR.match(text, pos)) or match[1] not in (
            ",",
            _CLOSING[bracket],
        ):
            raise ValueError("a bracket is not closed")
        bracket = match[1] == "," and bracket
        pos = match.end()
    return (keyword.upper(), members), pos
