"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Every element's subtree is hashed, and Spark counts the pages containing each hash per host. Pages
are then joined to their host's template and parsed again, which is cheaper than storing and
shuffling their DOM trees. Markup heuristics handle the cases that counts cannot: reader comments
and hosts with few pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from landloom import batches, runtime
from landloom.llm import storage, texts
from landloom.llm.html_pages import Page
from landloom.llm.storage import Materializer
from landloom.operators.joins import HEAVY_ROW_COST, salted_join, stored_lookup_join

# Subtrees on at least this fraction of a host's pages are joined to all of its pages as one list,
# which the threshold keeps short. Rarer subtrees are joined only to the pages that contain them.
# The value does not affect the extracted text.
LISTED_SHARE = 0.01

# Sentinel hash added to every page to count the pages per host. No real subtree has this hash.
_ANY_PAGE = 0


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for treating a subtree as part of its host's template.

    A subtree is recurring (e.g. a rotating advert) if it appears on at least `min_pages` pages,
    regardless of host size. It is fixed if its page count minus `chance_pages` is at least
    `fixed_share` of the host's pages. Versions of the same article count as one page.
    """

    min_pages: int = 3
    fixed_share: float = 0.5
    chance_pages: int = 2


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    pattern = (
        r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(lower(regexp_extract(url, pattern, 1)), lit(""))


def find_templates(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each recurring `subtree` per `host`, with `n_pages`, `host_pages` and `is_fixed`."""
    with storage.scratch(pages_df.sparkSession, "subtrees") as materialize:
        return _aggregate_templates(_hash_subtrees(pages_df), thresholds, materialize)


def extract_text(
    pages_df: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    separator: str = "\n",
) -> DataFrame:
    """Return the `page_id`, `url` and main `text` of each row, joining blocks with `separator`.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML yields an empty string, and there is no limit on page length or depth. Pages
    without a host have no template. Duplicate rows count as one page and get identical results.
    Empty input yields an empty DataFrame.
    """

    def extract_batch(
        html_batch: pa.Array, recurring: pa.Array, fixed: pa.Array
    ) -> Iterator[tuple]:
        def extract_article(row: int, html: str) -> str:
            hash_lists = (hashes[row].values for hashes in (recurring, fixed))
            template = (
                set(values.to_numpy().tolist() if values else ())
                for values in hash_lists
            )
            return separator.join(Page(html).article(*template))

        for rows, chunk in texts.iter_chunks(html_batch):
            yield rows, list(map(extract_article, rows.tolist(), chunk.to_pylist()))

    is_frequent = col("is_fixed") | (col("n_pages") >= LISTED_SHARE * col("host_pages"))
    with storage.scratch(pages_df.sparkSession, "subtrees") as materialize:
        hashed_df = materialize(_hash_subtrees(pages_df))
        subtrees_df = _aggregate_templates(hashed_df, thresholds, materialize)
        rare_df = storage.stored(
            _collect_subtrees_by_source(hashed_df, subtrees_df.filter(~is_frequent)),
            "rare-subtrees",
        )
    frequent_df = subtrees_df.filter(is_frequent)
    templates_df = frequent_df.groupBy("host").agg(
        collect_list("subtree").alias("recurring"),
        collect_list(when(col("is_fixed"), col("subtree"))).alias("fixed"),
    )

    keyed_df = _with_host_and_source(pages_df, "page_id", "url")
    if rare_df.select(explode("rare")).count() <= runtime.MAX_BROADCAST_ROWS:
        joined_df = keyed_df.join(broadcast(rare_df), "source", "left")
    else:
        joined_df = salted_join(
            keyed_df, rare_df, ["source"], "left", row_cost=HEAVY_ROW_COST
        )
    if frequent_df.count() <= runtime.MAX_BROADCAST_ROWS:
        joined_df = joined_df.join(broadcast(templates_df), "host", "left")
    else:
        counts_df = keyed_df.fillna("", "host").groupBy("host").count()
        joined_df = salted_join(
            joined_df.fillna("", "host"), templates_df, ["host"], "left", counts_df
        )
    all_recurring = flatten(array_compact(array("recurring", "rare")))
    joined_df = joined_df.withColumn("recurring", all_recurring)
    input_cols = ["html", "recurring", "fixed"]
    return batches.flat_map_rows(
        joined_df, extract_batch, input_cols, "text string", ["page_id", "url"]
    )


def _with_host_and_source(pages_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` and `html`, adding `host` and `source` (a hash of host and HTML)."""
    with_host_df = pages_df.select(
        *extra_cols, "html", extract_host("url").alias("host")
    )
    return with_host_df.withColumn("source", xxhash64("host", "html"))


def _hash_subtrees(pages_df: DataFrame) -> DataFrame:
    """Return the `host`, `source`, `page` identity and subtree `hashes` of pages with a host."""

    def hash_pages(html_batch: pa.Array) -> tuple:
        parsed = map(Page, html_batch.to_pylist())
        identities, subtrees = zip(
            *((page.identity(), page.subtrees()) for page in parsed)
        )
        return list(identities), [[_ANY_PAGE, *hashes] for hashes in subtrees]

    keyed_df = _with_host_and_source(pages_df).filter("host IS NOT NULL")
    return texts.map_texts(
        keyed_df,
        hash_pages,
        "page bigint, hashes array<bigint>",
        "html",
        ["host", "source"],
    )


def _aggregate_templates(
    hashed_df: DataFrame, thresholds: TemplateThresholds, materialize: Materializer
) -> DataFrame:
    counts_df = materialize(
        hashed_df.select("host", "page", explode("hashes").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count_distinct("page").alias("n_pages"))
        .filter(col("n_pages") >= thresholds.min_pages)
    )
    is_total = col("subtree") == _ANY_PAGE
    totals_df = counts_df.filter(is_total).select(
        "host", col("n_pages").alias("host_pages")
    )
    n_pages = col("n_pages")
    host_pages = col("host_pages")
    templates_df = (
        counts_df.filter(~is_total)
        .join(runtime.with_join_hint(totals_df), "host")
        .withColumn(
            "is_fixed",
            n_pages - thresholds.chance_pages >= thresholds.fixed_share * host_pages,
        )
    )
    return storage.stored(templates_df, "templates")


def _collect_subtrees_by_source(
    hashed_df: DataFrame, subtrees_df: DataFrame
) -> DataFrame:
    """Collect the hashes found in the materialized `subtrees_df` into `rare`, per `source`."""
    exploded_df = hashed_df.select("host", "source", explode("hashes").alias("subtree"))
    matched_df = stored_lookup_join(
        exploded_df, subtrees_df.select("host", "subtree"), ["host", "subtree"]
    )
    return matched_df.groupBy("source").agg(collect_set("subtree").alias("rare"))
