"""Fuzzy line-level deduplication across a corpus.

Lines are normalised to lowercase alphanumeric words. Two lines are linked if their edit similarity
is at least `percent`. In each connected component, the first occurrence by id and line number is
retained.

Candidate pairs come from two searches. SimHashes within Hamming distance `radius` match the closest
duplicates, and `line_grams` finds similar lines regardless of their SimHash distance.

Exact duplicates are collapsed first by a partial aggregate, and documents are joined to retained
lines rather than removed ones. This avoids skew: even a line that occurs in a third of all
documents is a single row in every join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import edit_distance, line_grams, pair_grid, simhash, storage, texts
from landloom.llm.expressions import WORD, id_sort_key, let
from landloom.llm.linkage import Linkage
from landloom.llm.storage import Materializer
from landloom.operators.joins import (
    HEAVY_ROW_COST,
    salted_join,
    stored_lookup_join,
    semi_join,
)

# Growth factor for the per-line candidate limit between search rounds.
WIDENING = 8
# Candidates are verified in batches of one pair per LINES_PER_PAIR lines, at least MIN_SLICE_PAIRS.
LINES_PER_PAIR, MIN_SLICE_PAIRS = 8, 240_000

_DOCUMENT = ["id", "version"]
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def dedup_lines(docs: DataFrame, radius: int = 5, percent: int = 80) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping first occurrences and all input columns.

    Lines without letters or digits are always retained. A row that loses all its words is dropped,
    while null and empty texts pass through unchanged. Lines are compared without truncation. Rows
    with the same id and text count as one document and get the same result; other rows sharing an
    id are ordered by a hash of their text, and null ids sort last. Empty input gives empty output.

    `radius` balances the work between the two searches. The SimHash search uses 21 tables at radius
    5 for up to ten million distinct lines, and 252 for a hundred billion, where radius 3 uses 20.
    The n-gram search is probabilistic and may miss a pair near `percent` with typos in most words.
    """
    keyed_docs = docs.select(
        id_sort_key().alias("id"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    retained = _retained_line_numbers(
        keyed_docs.select(*_DOCUMENT, "row.text"), radius, percent
    )
    text = col("row.text")
    deduped_lines = let(
        split(text, "\n"), lambda lines: transform("numbers", lambda n: lines[n])
    )
    deduped_text = when(text.isNotNull(), array_join(deduped_lines, "\n"))
    return (
        keyed_docs.join(retained.hint("merge"), _DOCUMENT)
        .select("row", explode(array(deduped_text)).alias("left"))
        .filter(col("left").eqNullSafe(text) | col("left").rlike(WORD))
        .select(col("row").withField("text", col("left")).alias("row"))
        .select("row.*")
    )


def _retained_line_numbers(docs: DataFrame, radius: int, percent: int) -> DataFrame:
    """Return the zero-based line `numbers` to retain, for each document that retains any."""
    spark = docs.sparkSession
    settings = _DROP_SHUFFLES | batches.SMALL_BATCHES
    with runtime.configured(spark, settings), storage.scratch(spark, "lines") as keep:
        output_schema = "number int, node bigint, fingerprint bigint"
        # Give each line without words its own node id so that it is never deduplicated.
        lines = keep(
            batches.flat_map_rows(docs, _extract_line_features, ["text"], output_schema)
            .withColumn("node", coalesce("node", xxhash64(*_DOCUMENT, "number")))
            .groupBy("node", "fingerprint")
            .agg(F.min(struct(*_DOCUMENT, "number")).alias("first"))
        )
        clustered = keep(_cluster_similar_lines(lines, docs, radius, percent, keep))
        canonical = clustered.groupBy("component").agg(
            min_by("node", "first").alias("node")
        )
        duplicates = keep(
            clustered.join(canonical.hint("merge"), "node", "left_anti").select("node")
        )
        retained = (
            lines.join(runtime.with_join_hint(duplicates), "node", "left_anti")
            .select("first.*")
            .groupBy(_DOCUMENT)
            .agg(sort_array(collect_list("number")).alias("numbers"))
        )
        return storage.stored(retained, "staying-lines")


def _cluster_similar_lines(
    lines: DataFrame, docs: DataFrame, radius: int, percent: int, keep: Materializer
) -> DataFrame:
    """Return the distinct lines that have a near-duplicate, labelled with their `component`."""
    lines = lines.filter("fingerprint IS NOT NULL")
    by_fingerprint = lines.groupBy("fingerprint")
    fingerprints = keep(
        by_fingerprint.agg(F.min("node").alias("pivot"), count("*").alias("n_lines"))
    )
    neighbours = simhash.find_near_neighbours(fingerprints, radius)
    min_neighbours = keep(
        neighbours.groupBy("fingerprint").agg(F.min("near").alias("near"))
    )
    candidate_hashes = keep(
        fingerprints.join(runtime.with_join_hint(min_neighbours), "fingerprint", "left")
        .filter("n_lines > 1 OR near IS NOT NULL")
        .drop("n_lines")
    )
    candidate_lines = keep(stored_lookup_join(lines, candidate_hashes, ["fingerprint"]))

    def are_similar(left: pa.Array, right: pa.Array) -> np.ndarray:
        return edit_distance.are_similar_batch(
            texts.strings(left), texts.strings(right), percent
        )

    normalised = _load_normalised_lines(lines, docs, percent)
    normalised = keep(normalised.withColumn("serial", monotonically_increasing_id()))
    linkage = Linkage(normalised.select("node", "spelling"), are_similar, keep)
    pivots = candidate_hashes.selectExpr("fingerprint AS near", "pivot AS b")
    pivot_pairs = stored_lookup_join(candidate_hashes, pivots, ["near"]).selectExpr(
        "pivot AS a", "b"
    )
    linkage.confirm(pivot_pairs.union(candidate_lines.select("pivot", "node")))
    _link_by_simhash(
        candidate_lines.select("node", "fingerprint"), linkage, radius, keep
    )
    _link_by_ngrams(normalised, linkage, percent, keep)
    return linkage.linked(lines.select("node", "first"))


def _link_by_simhash(
    lines: DataFrame, linkage: Linkage, radius: int, keep: Materializer
) -> None:
    """Link components by SimHash, raising the candidate limit until no results are truncated.

    Lines with the same component and fingerprint are represented by their minimum node. Only the
    final, untruncated search has its pairs expanded to all member lines.
    """
    limit = WIDENING
    while True:
        labelled = linkage.label(lines)
        group_keys = ["fingerprint", "component"]
        fingerprints = keep(
            labelled.groupBy(group_keys).agg(
                expr("min(node) node"), expr("count(*) count")
            )
        )
        candidates = simhash.across_components(fingerprints, radius, limit)
        pairs = keep(
            candidates.groupBy("a", "b").agg(F.max("has_more").alias("has_more"))
        )
        if pairs.filter("has_more").isEmpty():
            break
        linkage.confirm(pairs)
        limit *= WIDENING

    if pairs.isEmpty():
        return
    members = stored_lookup_join(
        labelled.withColumnRenamed("node", "line"),
        fingerprints,
        group_keys,
        counts=fingerprints,
    )
    for side in ("a", "b"):
        member_lines = members.selectExpr(f"node AS {side}", "line")
        counts = fingerprints.withColumnRenamed("node", side)
        expanded = salted_join(
            member_lines, pairs, [side], counts=counts, row_cost=HEAVY_ROW_COST
        )
        pairs = expanded.withColumn(side, col("line")).drop("line")
    linkage.confirm(pairs)


def _link_by_ngrams(
    normalised: DataFrame, linkage: Linkage, percent: int, keep: Materializer
) -> None:
    """Link components within shared n-gram buckets, retrying unfinished ones with a higher limit.

    Pairs are verified in batches small enough that their texts take less space than all lines.
    """
    spark = normalised.sparkSession
    limit = WIDENING**2
    unfinished_dfs = []
    n_lines, n_characters = normalised.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).first()
    batch_size = max(n_lines // LINES_PER_PAIR, MIN_SLICE_PAIRS)
    for shapes in line_grams.split_key_shapes(normalised, percent):
        with storage.scratch(spark, "buckets") as materialize_buckets:
            with storage.scratch(spark, "keys") as materialize_keys:
                bucketed = line_grams.in_shared_buckets(
                    normalised, percent, materialize_keys, shapes
                )
                lines = materialize_buckets(linkage.label(bucketed))
            max_length, *_ = shapes[-1]
            scaled_batch_size = max(batch_size, int(n_characters / (2 * max_length)))
            unfinished_dfs.append(
                _link_in_buckets(
                    lines, linkage, percent, limit, scaled_batch_size, keep
                )
            )
    unfinished = reduce(DataFrame.union, unfinished_dfs)
    while not unfinished.isEmpty():
        lines = keep(linkage.label(unfinished))
        limit = limit * WIDENING**2
        unfinished = _link_in_buckets(lines, linkage, percent, limit, batch_size, keep)


def _link_in_buckets(
    lines: DataFrame,
    linkage: Linkage,
    percent: int,
    limit: int,
    batch_size: int,
    keep: Materializer,
) -> DataFrame:
    """Verify one round of candidate pairs and materialize the lines with unfinished `buckets`."""
    spark = lines.sparkSession
    with storage.scratch(spark, "candidates") as materialize:
        with storage.scratch(spark, "passes") as materialize_pass:
            passes = line_grams.find_cross_component_pairs(lines, percent, limit)
            pass_results = reduce(DataFrame.union, map(materialize_pass, passes))
            candidates = materialize(pair_grid.merged(pass_results))
            by_node = pass_results.filter("unfinished IS NOT NULL").groupBy("node")
            unfinished = materialize(
                by_node.agg(collect_set("unfinished").alias("buckets"))
            )
        if n_pairs := pair_grid.count_pairs(candidates):
            linkage.confirm_lists(candidates, n_pairs // batch_size + 1)
        sketches = semi_join(
            lines.select("node", "size", "sketch"), unfinished.select("node")
        )
        return keep(sketches.join(unfinished.hint("merge"), "node"))


def _load_normalised_lines(
    lines: DataFrame, docs: DataFrame, percent: int
) -> DataFrame:
    """Return each distinct line's normalised text, size and sketch, from its first occurrence."""

    def normalise_batch(strings: pa.Array, numbers: pa.Array) -> Iterator[tuple]:
        parts = [
            _extract_normalised_lines(chunk, numbers.take(rows))
            for rows, chunk in texts.iter_chunks(strings)
        ]
        if parts:
            rows = ragged.parent_indices(ragged.list_sizes(numbers))
            normalised = pa.concat_arrays(parts)
            yield rows, _hash_lines(normalised), normalised, *line_grams.describe(
                normalised, percent
            )

    line_numbers = (
        lines.select("first.*")
        .groupBy(_DOCUMENT)
        .agg(collect_list("number").alias("numbers"))
    )
    source_docs = docs.join(
        runtime.with_join_hint(line_numbers, lines.count()), _DOCUMENT
    )
    source_docs = source_docs.dropDuplicates(_DOCUMENT)
    output_schema = f"node bigint, spelling string, {line_grams.DESCRIPTION}"
    return batches.flat_map_rows(
        source_docs, normalise_batch, ["text", "numbers"], output_schema, keep=()
    )


def _extract_normalised_lines(strings: pa.Array, numbers: pa.Array) -> pa.Array:
    """Extract and normalise the lines at the given line `numbers` of each text."""
    lines = pc.split_pattern(strings, "\n")
    parent_rows = ragged.parent_indices(ragged.list_sizes(numbers))
    indices = lines.offsets.to_numpy()[parent_rows] + numbers.flatten().to_numpy()
    return simhash.join_words(simhash.normalise_words(lines.values.take(indices)))


def _extract_line_features(strings: pa.Array) -> Iterator[tuple]:
    for rows, chunk in texts.iter_chunks(strings):
        lines = pc.split_pattern(chunk, "\n")
        counts = pc.list_value_length(lines).to_numpy()
        words = simhash.normalise_words(lines.flatten())
        features = _hash_lines(simhash.join_words(words)), simhash.fingerprints(words)
        yield (
            np.repeat(rows, counts),
            ragged.ranges(0, counts),
            *(pa.array(values, mask=words.per_text == 0) for values in features),
        )


def _hash_lines(normalised: pa.Array) -> np.ndarray:
    return texts.digests(normalised)[:, 0].astype(np.int64)
