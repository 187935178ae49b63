"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(column, lit(""))


def id_sort_key(column: str | Column = "doc_id") -> Column:
    """Return a non-null sort key that orders null ids last."""
    return coalesce(column, lit(MAX_ID)).cast("bigint")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    The optimizer may inline a plain column into a lambda, which would re-evaluate it per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Sum the elements of an array column."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
