"""Line-level quality filtering: remove failing lines and reject documents that lose too much text.

All logic uses built-in per-row expressions, so it needs no shuffle and no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landloom.llm.expressions import WORD, let, null_to_empty, total, words

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*(?:\s|\z)|[。！？।؟]"""
REPEATED_MARKS = r"[!?]{2,}"
CONSECUTIVE_DUPLICATE_WORD = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"
MENU_SEPARATOR = r"\s[|>»›·•/]\s"

# Lowercase phrases found in legal footers, consent banners and other page boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds for individual lines, the fraction of text removed, and the original text."""

    max_symbol_share: float = 0.1
    max_shouted_share: float = 0.25
    max_echoed_share: float = 0.4
    max_menu_item_words: int = 4
    max_fragment_words: int = 9
    max_notice_words: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute quality metrics and cleaned text for each row. The columns after `doc_id` are:

    - n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: metrics of the original text
    - base_failed: whether the text has too few words, or too many in repeated windows
    - line_faults, lost_share: each removed line's violation, and the fraction of characters removed
    - text: the lines that pass
    - kept: whether the text passes the base checks and stays within `max_lost_share`

    Null or empty text has no words and is rejected. Texts are never truncated. Rows are processed
    independently: duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", inline(array(_assess_text(null_to_empty("text"), rules)))
    )


def clean(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns and without failing lines."""
    # A generator keeps the optimizer from copying the whole assessment into the filter.
    assessment = explode(array(_assess_text(null_to_empty("text"), rules)))
    valid_df = docs.select(
        struct("*").alias("row"), assessment.alias("verdict")
    ).filter("verdict.kept")
    cleaned_row = col("row").withField("text", col("verdict.text"))
    return valid_df.select(cleaned_row.alias("row")).select("row.*")


def first_line_violation(line: Column, rules: Rules = Rules()) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def has_at_most_words(n_words: int) -> Column:
        return ~line.rlike(rf"\A(?:\s*+\S++){{{n_words + 1}}}")

    # Short-circuit so that a line's words are counted only after a rarer pattern has matched.
    is_menu = let(
        count_matches(MENU_SEPARATOR),
        lambda n: (n >= 2)
        & (count_matches(WORD) - n <= rules.max_menu_item_words * (n + 1)),
    )
    has_excess_punctuation = let(
        count_matches(REPEATED_MARKS),
        lambda n: (n >= 2) & (n > rules.max_shouted_share * count_matches(WORD)),
    )
    has_excess_repeats = let(
        count_matches(CONSECUTIVE_DUPLICATE_WORD),
        lambda n: (n > 3) & (n > rules.max_echoed_share * count_matches(WORD)),
    )
    has_excess_symbols = let(
        count_matches(SYMBOL),
        lambda n: (n > 2) & (n > rules.max_symbol_share * length(line)),
    )
    phrases = array(*map(lit, rules.boilerplate))
    has_boilerplate = let(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    return (
        when(has_at_most_words(0), None)
        .when(is_menu, "navigation")
        .when(has_excess_symbols, "symbols")
        .when(has_excess_punctuation, "shouting")
        .when(has_excess_repeats, "stutter")
        .when(
            has_at_most_words(rules.max_notice_words) & has_boilerplate, "boilerplate"
        )
        .when(
            has_at_most_words(rules.max_fragment_words) & ~line.rlike(SENTENCE_END),
            "fragment",
        )
    )


def count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the words covered by any `width`-word window that occurs more than once in the text."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["key"] == prev_window["key"]) | (
                window["key"] == next_window["key"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(lit(width), get(starts, i + 1) - start)
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda key, i: struct(key.alias("key"), i.alias("start"))
        )
        starts = let(sort_array(windows), find_repeated_starts)
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(has_repeats, let(starts, count_covered_words)).otherwise(0)

    return when(
        size(tokens) > width, let(_window_hashes(tokens, width), count_from_hashes)
    ).otherwise(0)


def _window_hashes(tokens: Column, width: int) -> Column:
    """Hash each `width`-word window by combining the hashes of its halves, which may overlap."""
    if width == 1:
        return transform(tokens, lambda word: xxhash64(word))

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return transform(right_hashes, lambda right, i: xxhash64(half_hashes[i], right))

    return let(_window_hashes(tokens, width - width // 2), combine_halves)


def _assess_text(text: Column, rules: Rules) -> Column:
    def compute_word_metrics(tokens: Column) -> Column:
        return struct(
            size(tokens).cast("bigint").alias("n"),
            length(array_join(tokens, "")).cast("bigint").alias("chars"),
            count_repeated_words(tokens, rules.repeat_window).alias("repeated"),
        )

    def count_chars(lines: Column) -> Column:
        return total(transform(lines, lambda line: length(line["text"])))

    def build_assessment(metrics: Column) -> Column:
        counts, lines = metrics["words"], metrics["lines"]
        nonblank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD))
        n_dup_lines = let(
            nonblank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        )
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        passed_lines = F.filter(lines, lambda line: line["fault"].isNull())
        removed_fraction = count_chars(failed_lines) / greatest(
            count_chars(lines), lit(1)
        )
        is_repetitive = (
            100 * counts["repeated"] > rules.max_repeat_percent * counts["n"]
        )
        base_failed = (counts["n"] < rules.min_words) | is_repetitive
        return struct(
            counts["n"].alias("n_words"),
            counts["chars"].alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            counts["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
            failed_lines["fault"].alias("line_faults"),
            removed_fraction.alias("lost_share"),
            array_join(passed_lines["text"], "\n").alias("text"),
        )

    checked_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        ),
    )
    word_metrics = let(words(text), compute_word_metrics)
    return let(
        struct(word_metrics.alias("words"), checked_lines.alias("lines")),
        build_assessment,
    )
