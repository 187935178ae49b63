"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), in built-in expressions.

Running prose is rich in common words, and menus and adverts are not. A signature is such an anchor
word with a short chain of the content words after it, and a fingerprint is a text's set of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landloom import runtime
from landloom.llm import storage
from landloom.llm.expressions import let, null_to_empty
from landloom.operators.joins import (
    HEAVY_ROW_COST,
    salted_join,
    stored_lookup_join,
    with_endpoint_values,
)

# The commonest words of English, German, French and Spanish, a line for each.
ANCHORS = tuple("""
    a an and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se una y
    """.split())

_TOKEN = r"[\p{L}\p{N}\p{M}]+|[\n。]"


@dataclass(frozen=True)
class SpotSigsConfig:
    """A chain has `chain_length` content words, every `distance`-th one after its anchor."""

    anchors: tuple[str, ...] = ANCHORS
    distance: int = 1
    chain_length: int = 2


def signatures(text: str | Column, spots: SpotSigsConfig = SpotSigsConfig()) -> Column:
    """The sorted distinct signature hashes of a text, of which there is at least one.

    Case and punctuation are ignored. The start of a line is an anchor too, which serves texts in
    other languages. A chain ends with its text. A text without any content word, such as an empty
    or null one, has the hash of its whole self.
    """
    anchors = sorted({"\n", "。", *spots.anchors})

    def chains(found: Column) -> Column:
        def chain(anchor: Column, n_anchors_before: Column) -> Column:
            before = anchor["place"] - n_anchors_before
            steps = range(1, spots.chain_length + 1)
            links = [
                get(found["content"], before + step * spots.distance - 1)
                for step in steps
            ]
            return when(links[0].isNotNull(), xxhash64(anchor["word"], *links))

        return sort_array(
            array_distinct(array_compact(transform(found["anchors"], chain)))
        )

    def divide(tokens: Column) -> Column:
        def as_anchor(word: Column, place: Column) -> Column:
            return when(
                word.isin(anchors), struct(word.alias("word"), place.alias("place"))
            )

        return struct(
            array_compact(transform(tokens, as_anchor)).alias("anchors"),
            F.filter(tokens, lambda word: ~word.isin(anchors)).alias("content"),
        )

    lowered = concat(lit("\n"), lower(null_to_empty(text)))
    hashes = let(let(regexp_extract_all(lowered, lit(_TOKEN), 0), divide), chains)
    whole = array(xxhash64(lowered))
    return let(hashes, lambda some: when(F.size(some) > 0, some).otherwise(whole))


def format_fingerprint(hashes: str | Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, separated by spaces."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def likeness(a: Column, b: Column, percent: int = 0) -> Column:
    """The Jaccard similarity of two fingerprints, or null where their sizes rule out `percent`."""
    sizes = F.size(a), F.size(b)
    exact = let(F.size(array_intersect(a, b)), lambda n: n / (sizes[0] + sizes[1] - n))
    return when(100.0 * least(*sizes) >= float(percent) * greatest(*sizes), exact)


def length_class(size: Column, percent: int = 80) -> Column:
    """The partition of a set length. Sets that are `percent` alike lie at most one apart."""
    return floor(log(100.5 / percent, size))


def fingerprint(docs: DataFrame, spots: SpotSigsConfig = SpotSigsConfig()) -> DataFrame:
    """The `doc_id` and `signatures` of every row, each on its own and whatever its length."""
    return docs.select("doc_id", signatures("text", spots).alias("signatures"))


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    percent: int = 0,
    spots: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Compare each row's `text` with other texts of that row, in the columns named `versions`.

    Returns the `keep` columns, `fingerprint` and `length_class`, and for each version
    `<name>_fingerprint` and `near_<name>`: its likeness to the text, or null if their sizes alone
    rule out `percent`.

    Null texts are empty, and texts of any length count whole. Rows are independent: repeated rows
    and null ids come back as they are, other columns are ignored, and no rows give none.
    """
    signed = docs.select(
        *keep, *(signatures(t, spots).alias(t) for t in ["text", *versions])
    )
    return signed.select(
        *keep,
        format_fingerprint("text").alias("fingerprint"),
        *(format_fingerprint(name).alias(f"{name}_fingerprint") for name in versions),
        *(
            likeness(signed.text, signed[name], percent).alias(f"near_{name}")
            for name in versions
        ),
        length_class(F.size("text")).alias("length_class"),
    )


def match(
    docs: DataFrame, percent: int = 80, spots: SpotSigsConfig = SpotSigsConfig()
) -> tuple[DataFrame, DataFrame]:
    """Every document's class of equal fingerprints, and all links between similar classes.

    The members are (doc_id, class_id), the latter being the smallest id of the class. The links are
    (a, b, likeness) with a < b, for all classes that are at least `percent` alike. Null and empty
    texts form one class. Rows without an id are left out, and repeated rows count once.
    """
    with storage.scratch(docs.sparkSession, "spots") as keep:
        prints = keep(fingerprint(docs.filter(col("doc_id").isNotNull()), spots))
        halves = xxhash64("signatures"), xxhash64(lit(1), "signatures")
        prints = prints.withColumn(
            "digest", struct(*halves).cast("struct<a:bigint,b:bigint>")
        )
        classes = keep(
            prints.groupBy("digest").agg(
                expr("min(doc_id) class_id"), expr("count(*) count")
            )
        )
        classed = stored_lookup_join(
            prints.drop("signatures"), classes, ["digest"], counts=classes
        )
        sets = (
            prints.withColumnRenamed("doc_id", "class_id")
            .join(runtime.with_join_hint(classes), ["digest", "class_id"], "left_semi")
            .select("class_id", "signatures")
        )

        candidates = keep(_find_candidate_pairs(sets, percent, keep))
        pairs = with_endpoint_values(candidates, sets, max_degree=candidates.count())
        measured = explode(array(likeness(col("of_a"), col("of_b"), percent)))
        links = pairs.select("a", "b", measured.alias("likeness"))
        return (
            storage.stored(
                classed.select("doc_id", "class_id").distinct(), "spot-classes"
            ),
            storage.stored(
                links.filter(col("likeness") >= percent / 100).distinct(), "spot-links"
            ),
        )


def _find_candidate_pairs(
    sets: DataFrame, percent: int, keep: storage.Materializer
) -> DataFrame:
    """Pairs from an inverted index per length class, pruned to each set's rarest signatures."""
    postings = sets.selectExpr(
        "class_id", "bigint(size(signatures)) size", "explode(signatures) spot"
    )
    shared = keep(postings.groupBy("spot").count().filter("count > 1"))
    # `rest` counts a signature and all commoner ones, which bounds the overlap from there on.
    index = keep(
        stored_lookup_join(postings, shared, ["spot"], counts=shared)
        .groupBy("class_id", "size")
        .agg(expr("sort_array(collect_set((count, spot))).spot AS ordered"))
        .selectExpr(
            "class_id", "size", "bigint(size(ordered)) AS n", "posexplode(ordered)"
        )
        .selectExpr("class_id", "size", "n - pos AS rest", "col AS spot")
        .filter(f"100 * rest >= {percent} * size")
        .withColumn("length_class", length_class(col("size"), percent))
    )
    probes = index.selectExpr(
        "spot",
        "explode(array(length_class, length_class + 1)) AS length_class",
        "struct(class_id, size, rest) AS probe",
    )
    return (
        salted_join(index, probes, ["spot", "length_class"], row_cost=HEAVY_ROW_COST)
        .filter("(probe.size, probe.class_id) < (size, class_id)")
        .filter("probe.class_id != class_id")
        .filter(
            f"{100 + percent} * least(probe.rest, rest) >= {percent} * (probe.size + size)"
        )
        .selectExpr(
            "least(probe.class_id, class_id) a", "greatest(probe.class_id, class_id) b"
        )
        .distinct()
    )
