"""Aggregate expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def union_bounds(x_min: str, y_min: str, x_max: str, y_max: str) -> list[Column]:
    """Aggregate bounding boxes into their envelope, keeping the four column names."""
    min_exprs = [expr(f"min({name}) AS {name}") for name in (x_min, y_min)]
    return min_exprs + [expr(f"max({name}) AS {name}") for name in (x_max, y_max)]


def commonest(count_col: str, code_col: str = "class_code") -> Column:
    """Return the code with the highest count, breaking ties by lowest code."""
    # Bitwise NOT reverses the sort order of codes and, unlike negation, cannot overflow.
    return expr(f"~max(struct({count_col}, ~{code_col} AS reversed)).reversed")
