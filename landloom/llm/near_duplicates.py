"""Find groups of near-duplicate documents with an LSH forest of MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each tree sorts the nodes by its rotation of the signature, and neighbours become candidates. The
   sort is range-partitioned, so a dense region is spread over as many tasks as it needs.
3. Candidates are verified against their full shingle sets: first each node's best candidate, then
   all others that would still merge two components.
4. Splitting a dense region can miss pairs. If such a region still contains several components, an
   exact prefix-filter join among its nodes finds all remaining links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import linkage, minhash, storage, texts
from landloom.llm.linkage import Linkage
from landloom.llm.minhash import Forest
from landloom.llm.storage import Materializer
from landloom.operators.joins import (
    HEAVY_ROW_COST,
    salted_join,
    stored_lookup_join,
    with_endpoint_values,
)


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return `n_shingles`, `component_id`, `kept` and `n_rows` for every `doc_id`.

    Two documents are linked if their word shingle sets have Jaccard similarity >= `percent`.
    `component_id` is the smallest id in the connected component, and that document is `kept`.

    A null or empty text has no shingles and no links. Texts are never truncated. Rows that share an
    id form one document of `n_rows` rows, with all their links and the size of their largest set.
    Rows with a null id have no links and are kept. Empty input produces an empty result.
    """

    def compute_signatures(strings: pa.Array) -> tuple:
        shingles, offsets = minhash.shingle_sets(strings, shingle_words)
        digests = texts.digests(ragged.pack(shingles, offsets))
        packed = ragged.pack(digests.ravel(), 2 * np.arange(len(offsets)))
        return np.diff(offsets), packed, forest.signatures(shingles, offsets)

    def compute_shingles(strings: pa.Array) -> tuple:
        return (ragged.pack(*minhash.shingle_sets(strings, shingle_words)),)

    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with storage.scratch(docs.sparkSession, "forest") as keep:
        signatures = keep(
            texts.map_texts(
                docs,
                compute_signatures,
                "n_shingles bigint, digest binary, signature binary",
            )
        )
        nodes = keep(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "signature")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        neighbours = keep(_find_forest_neighbours(nodes, forest))
        candidates = keep(_filter_candidate_pairs(neighbours, nodes, forest, percent))
        open_region_nodes = neighbours.filter("region IS NOT NULL").select(
            "node", "region"
        )

        candidate_ids = keep(
            linkage.ends(candidates).union(open_region_nodes.select("node")).distinct()
        )
        candidate_docs = docs.join(
            runtime.with_join_hint(candidate_ids.toDF("doc_id")), "doc_id", "left_semi"
        )
        shingle_sets = keep(
            texts.map_texts(candidate_docs, compute_shingles, "shingles binary").toDF(
                "node", "shingles"
            )
        )

        components = Linkage(
            shingle_sets,
            lambda left, right: minhash.are_similar(left, right, percent),
            keep,
        )
        components.confirm(
            candidates.groupBy("b").agg(expr("max_by(a, (agreement, ~a)) AS a"))
        )
        components.confirm(candidates)
        unresolved = keep(
            _filter_multi_component_regions(components.label(open_region_nodes), keep)
        )
        if n_unresolved := unresolved.count():
            unresolved_sets = shingle_sets.join(
                runtime.with_join_hint(unresolved, n_unresolved), "node"
            )
            components.confirm(_prefix_filter_pairs(unresolved_sets, percent, keep))

        result = (
            components.label(_assign_node_ids(signatures, nodes))
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min("component").alias("component_id"),
                expr("doc_id <=> min(component) AS kept"),
                count("*").alias("n_rows"),
            )
        )
        return storage.stored(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the full rows that `find_duplicate_groups` keeps, deduplicated by id and text."""
    groups = find_duplicate_groups(docs, shingle_words, percent, forest)
    duplicates = groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(runtime.with_join_hint(duplicates), "doc_id", "left_anti")
    repeated_rows = rows.join(
        runtime.with_join_hint(duplicates.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id", "row.text").agg(
        first("row").alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _assign_node_ids(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `node` (the smallest id with the same set)."""
    duplicates = nodes.filter("copies > 1").selectExpr(
        "digest", "node", "copies AS count"
    )
    joined = stored_lookup_join(
        signatures.drop("signature"), duplicates, ["digest"], "left", counts=duplicates
    )
    node = when(col("doc_id").isNotNull(), coalesce("node", "doc_id"))
    return joined.select("doc_id", "n_shingles", node.alias("node"))


def _find_forest_neighbours(nodes: DataFrame, forest: Forest) -> DataFrame:
    doubled_signature = concat("signature", "signature")
    paths = [
        concat(
            lit(bytes([tree])),
            substring(doubled_signature, 1 + tree * forest.min_depth, forest.max_depth),
        )
        for tree in range(forest.trees)
    ]
    sorted_paths = (
        nodes.select(explode(array(*paths)).alias("path"), "node")
        .repartitionByRange(
            runtime.get_num_partitions(nodes.sparkSession), "path", "node"
        )
        .sortWithinPartitions("path", "node")
    )
    schema = "node bigint, candidates array<bigint>, region bigint"
    return batches.flat_map_rows(
        sorted_paths, forest.neighbours, ["path", "node"], schema
    )


def _filter_candidate_pairs(
    neighbours: DataFrame, nodes: DataFrame, forest: Forest, percent: int
) -> DataFrame:
    """Return the distinct candidate pairs a < b that pass the full signature comparison."""
    pairs = (
        neighbours.select("node", explode("candidates").alias("other"))
        .selectExpr("least(node, other) AS a", "greatest(node, other) AS b")
        .distinct()
    )
    max_degree = 2 * forest.trees * forest.leaf_size
    return batches.flat_map_rows(
        with_endpoint_values(pairs, nodes.select("node", "signature"), max_degree),
        lambda left, right: forest.plausible(left, right, percent),
        ["of_a", "of_b"],
        "agreement bigint",
    )


def _filter_multi_component_regions(
    region_nodes: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the distinct (node, component) rows of regions with more than one component."""
    mixed_regions = keep(
        region_nodes.groupBy("region")
        .agg(
            expr("min(component) < max(component) AS is_mixed"),
            expr("count(*) AS count"),
        )
        .filter("is_mixed")
    )
    matched = stored_lookup_join(
        region_nodes, mixed_regions, ["region"], "left_semi", counts=mixed_regions
    )
    return matched.select("node", "component").distinct()


def _prefix_filter_pairs(
    shingle_sets: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return all cross-component pairs that pass the prefix filter (Xiao et al., 2008).

    With shingles sorted rarest first, two similar sets must share one early enough that the rest of
    both can still reach the required overlap. Documents that only quote the same passage have
    unique shingles in their prefixes, and are never paired.
    """

    def unpack_shingles(packed: pa.Array) -> tuple:
        shingles, offsets = ragged.unpack(packed, np.int64)
        return np.diff(offsets), ragged.to_list_array(np.diff(offsets), shingles)

    id_cols = ["node", "component"]
    unpacked = texts.map_texts(
        shingle_sets,
        unpack_shingles,
        "size bigint, list array<bigint>",
        "shingles",
        id_cols,
    )
    postings = unpacked.select(*id_cols, "size", explode("list").alias("shingle"))
    shared_shingles = keep(postings.groupBy("shingle").count().filter("count > 1"))

    # `rest` counts a shingle and all that follow it, an upper bound on the remaining overlap.
    prefixes = keep(
        stored_lookup_join(
            postings, shared_shingles, ["shingle"], counts=shared_shingles
        )
        .groupBy(*id_cols, "size")
        .agg(expr("sort_array(collect_list((count, shingle))).shingle AS ordered"))
        .withColumn(
            "n_early", expr(f"size(ordered) - (size * {percent} + 99) div 100 + 1")
        )
        .filter("n_early > 0")
        .selectExpr(
            *id_cols,
            "size",
            "size(ordered) AS n",
            "posexplode(slice(ordered, 1, n_early))",
        )
        .selectExpr(*id_cols, "size", "n - pos AS rest", "col AS shingle")
    )
    # Every pair has an endpoint outside its shingle's most frequent component, so that component
    # can be left out of the probe side.
    mixed_shingles = keep(
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("commonest"),
            count("*").alias("n_components"),
            F.sum("count").alias("count"),
        )
        .filter("n_components > 1")
    )
    prefixes = stored_lookup_join(
        prefixes, mixed_shingles, ["shingle"], counts=mixed_shingles
    )
    probes = prefixes.filter("component != commonest").select(
        "shingle", struct(*id_cols, "size", "rest").alias("probe")
    )
    return (
        salted_join(
            prefixes,
            probes,
            ["shingle"],
            counts=mixed_shingles,
            row_cost=HEAVY_ROW_COST,
        )
        .filter("probe.component != component")
        .filter(
            f"{100 + percent} * least(probe.rest, rest) >= {percent} * (probe.size + size)"
        )
        .selectExpr("least(probe.node, node) AS a", "greatest(probe.node, node) AS b")
        .distinct()
    )
