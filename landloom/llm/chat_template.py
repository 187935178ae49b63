"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Roles and texts are escaped by doubling
every backslash and inserting one after the first character of each control string. This prevents
special-token injection, and removing the escaping backslashes restores the original text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from landloom.llm.expressions import id_sort_key, null_to_empty

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# This template's special-token prefix, plus the special tokens of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")

POSITIONS_PER_PART = 1024

_NEEDS_ESCAPE = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)


def escape(text: Column) -> Column:
    """Escape all backslashes and control strings in `text`."""
    return regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def render(
    turns: DataFrame,
    trained_role: str = "assistant",
    positions_per_part: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Render (conv_id, position, step, role, text) rows as (conv_id, part, text, loss_spans).

    Loss spans are code point offsets that cover exactly the text of the `trained_role` turns.
    Conversations are split into parts every `positions_per_part` positions, so even a very long
    one is distributed across tasks.

    Null roles and texts are treated as empty strings, and texts are never split or truncated. Null
    positions sort last. Ties are broken by role and text, and duplicate turns are kept. Rows with
    a null conv_id form a single conversation. Empty input produces empty output.
    """
    escaped_role = replace(escape(col("role")), lit("\n"), lit("\\\n"))
    normalized = turns.select(
        "conv_id",
        id_sort_key("position").alias("position"),
        "step",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumns(
        {
            "part": expr(f"position div {positions_per_part}"),
            "head": concat(lit(OPEN), escaped_role, lit("\n")),
        }
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position", "step", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        normalized.withColumn("n_chars", length(escape(col("text"))))
        .withColumn(
            "until",
            F.sum(length("head") + col("n_chars") + len(CLOSE)).over(cumulative_window),
        )
        .withColumn("end", (col("until") - len(CLOSE)).cast("int"))
    )
    turn = struct(
        "end",
        concat("head", escape(col("text")), lit(CLOSE)).alias("text"),
        when(
            col("role") == trained_role, expr("(`end` - n_chars AS start, `end`)")
        ).alias("span"),
    )
    return (
        with_offsets.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            "array_join(turns.text, '') AS text",
            "array_compact(turns.span) AS loss_spans",
        )
    )


def parse_turns(text: str | Column) -> Column:
    """Parse rendered text into an array of (role, text) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = regexp_extract(turn, rf"(?s)^{re.escape(OPEN)}((?:[^\\\n]++|\\.)*+)", 1)
        body = substr(turn, length(role) + len(OPEN) + 2)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(CLOSE)), ""), parse_turn)


def extract_loss_texts(text: str | Column, spans: str | Column) -> Column:
    """Extract and unescape the rendered text covered by each loss span."""
    return transform(
        spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
