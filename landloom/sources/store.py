"""Transactional output folders whose Parquet tables and plain files are committed atomically.

Each transaction writes to a new *edition* directory inside the folder. A small manifest,
CURRENT.json, lists the directories that make up each table, and replacing it commits the
transaction. A failed job therefore leaves the previous snapshot intact, and readers never see a
partial write.

An update appends a *part* to a table: its new rows, and the delete keys of the older rows they
replace. Parts of similar size are compacted, so a table has at most a few dozen at any size. Files
are never deleted; `Store.superseded` lists what a retention job may remove. Concurrent writers are
not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from landloom import runtime
from landloom.sources import files

# Every part but the newest has at least this many times the rows of the next one.
COMPACTION_FACTOR = 4


@dataclass(frozen=True)
class TableWrite:
    """Rows to append or upsert. Existing rows that match any key in `replacing` are removed.

    Rows are clustered and sorted by the `together` expressions, so filters on them skip most of a
    file. `by` is the partition column. Set `is_spread` if the rows are already evenly partitioned,
    so they are only sorted within partitions and not shuffled again.
    """

    rows: DataFrame
    replacing: DataFrame | None = None
    together: Sequence[str] = ()
    by: str | None = None
    is_spread: bool = False


class Store:
    """A snapshot of an output folder's committed state, taken when this object is created."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._pointer = f"{self.folder}/CURRENT.json"
        state = (
            json.loads(files.read_bytes(self._pointer))
            if files.exists(self._pointer)
            else {}
        )
        self._tables: dict[str, dict] = state.get("tables", {})
        self._folders: dict[str, str] = state.get("folders", {})
        self.notes: dict[str, Any] = state.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._folders

    def read(self, name: str) -> DataFrame:
        """Read a table. Filters are pushed down to the files of all its parts."""
        return self._current(name, self.parts(name))

    def read_or_empty(self, name: str, template: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with `template`'s schema if it is missing."""
        return self.read(name) if name in self else template.limit(0)

    def parts(self, name: str) -> list[dict]:
        """Return a table's parts, oldest first, with the paths of their `rows` and delete `keys`."""
        if name not in self._tables:
            raise FileNotFoundError(f"{self.folder} holds no table {name!r}")
        return self._tables[name]["parts"]

    def path(self, name: str) -> str:
        """Return the path of a folder of plain files."""
        return f"{self.folder}/{self._folders[name]}"

    def superseded(self) -> list[str]:
        """List the edition directories that this snapshot no longer references."""
        table_paths = [
            part["rows"] for name in self._tables for part in self.parts(name)
        ]
        referenced = {
            path.partition("/")[0] for path in (*table_paths, *self._folders.values())
        }
        names = {
            entry.base_name for entry in files.list_entries(self.folder)
        } - referenced
        return [
            f"{self.folder}/{name}"
            for name in sorted(names)
            if name.startswith("edition-")
        ]

    def _current(self, name: str, parts: list[dict]) -> DataFrame:
        """Merge consecutive parts on read, dropping rows that match a later part's delete keys."""

        def read_indexed_parts(kind: str, start: int) -> list[DataFrame]:
            return [
                self._open(name, part, kind).withColumn(f"_{kind}_part", lit(index))
                for index, part in enumerate(parts)
                if index >= start and kind in part
            ]

        rows = reduce(DataFrame.union, read_indexed_parts("rows", 0))
        if key_dfs := read_indexed_parts("keys", 1):
            keys = reduce(DataFrame.union, key_dfs)
            conditions = [rows[key] == keys[key] for key in keys.columns[:-1]]
            keys = runtime.with_join_hint(
                keys, sum(part.get("n_keys", 0) for part in parts[1:])
            )
            rows = rows.join(
                keys, [*conditions, expr("_rows_part < _keys_part")], "left_anti"
            )
        return rows.drop("_rows_part")

    def _open(self, name: str, part: dict, kind: str) -> DataFrame:
        schema = StructType.fromJson(self._tables[name][kind])
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{part[kind]}")
            .to(schema)
        )


class Transaction(Store):
    """The pending state of an output folder. Reads include its own uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: str, keep: bool) -> None:
        super().__init__(spark, folder)
        self._name = f"edition-{uuid.uuid4().hex[:12]}"
        if not keep:
            self._tables = {}
            self._folders = {}
            self.notes = {}

    def write(self, **tables: DataFrame | TableWrite) -> None:
        """Overwrite tables or append parts to them concurrently, using keywords as table names."""
        runtime.together(
            self.spark, *(partial(self._write, *table) for table in tables.items())
        )

    def new_folder(self, name: str, idempotency_key: str | None = None) -> str:
        """Create a folder for plain files that is committed with this transaction.

        Runs that produce the same files can pass the same `idempotency_key` to share one folder, so
        a restart or rerun resumes the existing output instead of duplicating it.
        """
        self._folders[name] = (
            f"{f'edition-{idempotency_key}' if idempotency_key else self._name}/{name}"
        )
        files.make_folder(self.path(name))
        return self.path(name)

    def publish(self) -> None:
        state = {"tables": self._tables, "folders": self._folders, "notes": self.notes}
        files.write_bytes(self._pointer, json.dumps(state, sort_keys=True).encode())

    def _write(self, name: str, table: DataFrame | TableWrite) -> None:
        if isinstance(table, TableWrite) and name in self:
            self._fold(name, table)
        else:
            table = table if isinstance(table, TableWrite) else TableWrite(table)
            self._tables[name] = {"parts": []}
        self._append(name, table, name)

    def _fold(self, name: str, template: TableWrite) -> None:
        """Compact the newest parts until the preceding one is COMPACTION_FACTOR times as large."""
        parts = self.parts(name)
        if len(parts) < 2:
            return
        for part in parts:
            if "size" not in part:
                part["size"] = max(
                    self._open(name, part, "rows").count(), part.get("n_keys", 0), 1
                )
        start = len(parts) - 1
        while start and parts[start - 1]["size"] < COMPACTION_FACTOR * sum(
            p["size"] for p in parts[start:]
        ):
            start -= 1
        if len(to_compact := parts[start:]) > 1:
            key_dfs = [
                self._open(name, part, "keys") for part in to_compact if "keys" in part
            ]
            keys = reduce(DataFrame.union, key_dfs) if key_dfs else None
            compacted = TableWrite(
                self._current(name, to_compact), keys, template.together, template.by
            )
            del parts[start:]
            self._append(name, compacted, f"{name}-folded")

    def _append(self, name: str, part: TableWrite, directory: str) -> None:
        table, rows = self._tables[name], part.rows
        if part.together:
            sort_keys = {f"_order{i}": expr(key) for i, key in enumerate(part.together)}
            rows = rows.withColumns(sort_keys)
            rows = rows if part.is_spread else rows.hint("rebalance", *sort_keys)
            rows = rows.sortWithinPartitions(*filter(None, [part.by]), *sort_keys).drop(
                *sort_keys
            )
        part_metadata = {"rows": f"{self._name}/{directory}"}
        rows.write.parquet(
            f"{self.folder}/{part_metadata['rows']}", partitionBy=part.by
        )
        table["rows"] = rows.schema.toNullable().jsonValue()
        if part.replacing is not None and table["parts"]:
            part_metadata["keys"] = f"{part_metadata['rows']}-replaces"
            part.replacing.distinct().write.parquet(
                f"{self.folder}/{part_metadata['keys']}"
            )
            table["keys"] = part.replacing.schema.toNullable().jsonValue()
            part_metadata["n_keys"] = self._open(name, part_metadata, "keys").count()
        table["parts"].append(part_metadata)


@contextmanager
def replace(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Open a transaction that overwrites a folder's contents and commits if the block succeeds."""
    transaction = Transaction(spark, folder, keep=False)
    yield transaction
    transaction.publish()


@contextmanager
def update(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Like `replace`, but preserve existing contents that the transaction does not write."""
    transaction = Transaction(spark, folder, keep=True)
    yield transaction
    transaction.publish()


def save(folder: str, **tables: DataFrame | TableWrite) -> Store:
    """Overwrite the contents of `folder` with the given tables."""
    first_table = next(iter(tables.values()))
    spark = (
        first_table if isinstance(first_table, DataFrame) else first_table.rows
    ).sparkSession
    with replace(spark, folder) as transaction:
        transaction.write(**tables)
    return transaction
