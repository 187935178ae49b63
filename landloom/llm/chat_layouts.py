"""Normalize JSON chat records to canonical turns, detecting their layout by schema fingerprint.

A record's schema is the set of its nested field paths, such as `messages[].role`. The schema's
hash selects a layout, which declares the paths to roles and text. To support a new source, declare
another layout. Use `summarize_schemas` to find schemas that have no matching layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from landloom.llm import texts

# Maximum number of entries in each task's schema-to-layout cache.
_SCHEMA_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts one turn with a fixed role from the values at `paths`, or none if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        if values := _texts_at(record, self.paths):
            yield self.role, "\n\n".join(filter(None, values))


@dataclass(frozen=True)
class TurnList:
    """Extracts one turn per message at `path`, reading the role from the message.

    Null roles and texts become empty strings.
    """

    path: str
    role: str
    paths: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for message in _values_at(record, self.path):
            role = "".join(_texts_at(message, [self.role]))
            yield self.aliases.get(role, role), "\n\n".join(
                _texts_at(message, self.paths)
            )


@dataclass(frozen=True)
class Layout:
    """A chat record format: its required field paths (`needs`) and turn extractors (`sources`)."""

    name: str
    needs: tuple[str, ...]
    sources: tuple[FixedRoleTurn | TurnList, ...]


def _prompt_response_layout(
    prompt_path: str, response_path: str, *context_paths: str
) -> Layout:
    sources = (
        _SYSTEM,
        FixedRoleTurn("user", (prompt_path, *context_paths)),
        FixedRoleTurn("assistant", (response_path,)),
    )
    return Layout(
        f"{prompt_path}_{response_path}", (prompt_path, response_path), sources
    )


_SYSTEM = FixedRoleTurn("system", ("system", "system_prompt"))
_CONTENT = "content", "content[].text"
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Order matters: a schema matches the first layout whose required paths it contains.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM, TurnList("messages[]", "role", _CONTENT)),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM, TurnList("conversations[]", "from", ("value",), _ROLE_ALIASES)),
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts"),
        (_SYSTEM, TurnList("contents[]", "role", ("parts[].text",), _ROLE_ALIASES)),
    ),
    _prompt_response_layout("instruction", "output", "input"),
    _prompt_response_layout("instruction", "response", "context"),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("question", "answer", "context"),
    Layout("turn", ("role",), (TurnList("", "role", ("text", *_CONTENT)),)),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Return all nested field paths in a JSON value, regardless of the fields' values."""
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{path}[]") for item in value))
    if isinstance(value, dict):
        fields = {
            f"{path}.{name}" if path else name: item for name, item in value.items()
        }
        return set(fields).union(
            *(field_paths(item, subpath) for subpath, item in fields.items())
        )
    return set()


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Map (conv_id, position, record) rows to (conv_id, position, fingerprint, layout, turns).

    `position` orders the records within a conversation. Null records, invalid JSON and unknown
    schemas produce a null layout and no turns. Each record is parsed independently and in full,
    regardless of its length.
    """
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(raw_json: str) -> tuple:
        try:
            record = json.loads(raw_json, parse_int=str, parse_float=str)
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return None, None, []
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == _SCHEMA_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (
                    candidate
                    for candidate in layouts
                    if paths.issuperset(candidate.needs)
                ),
                None,
            )
        if not (layout := layout_cache[fingerprint]):
            return fingerprint, None, []
        return (
            fingerprint,
            layout.name,
            [t for source in layout.sources for t in source.turns(record)],
        )

    def parse_batch(batch: pa.Array) -> tuple:
        return tuple(map(list, zip(*map(parse_record, batch.to_pylist()))))

    output_schema = "fingerprint string, layout string, turns array<struct<role:string,text:string>>"
    return texts.map_texts(
        records, parse_batch, output_schema, "record", ["conv_id", "position"]
    )


def extract_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return one (conv_id, position, step, role, text) row per turn found by `detect_layouts`."""
    exploded = detect_layouts(records, layouts).selectExpr(
        "conv_id", "position", "posexplode(turns)"
    )
    return exploded.selectExpr("conv_id", "position", "pos AS step", "col.*")


def summarize_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each schema's matching layout (if any), record count and an example conv_id."""
    return (
        detect_layouts(records, layouts)
        .groupBy("fingerprint", "layout")
        .agg(count("*").alias("n_records"), F.min("conv_id").alias("example_conv_id"))
    )


def _values_at(value: object, path: str) -> list:
    values = [value]
    for segment in filter(None, path.split(".")):
        values = [
            item.get(segment.removesuffix("[]"))
            for item in values
            if isinstance(item, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for items in values if isinstance(items, list) for item in items
            ]
    return [item for item in values if item is not None]


def _texts_at(value: object, paths: Sequence[str]) -> list[str]:
    """Return the scalars at `paths` as strings. Lone surrogates, which JSON allows, become '?'."""
    values = (item for path in paths for item in _values_at(value, path))
    normalized = (
        json.dumps(item) if isinstance(item, bool) else item for item in values
    )
    return [
        item.encode(errors="replace").decode()
        for item in normalized
        if isinstance(item, str)
    ]
