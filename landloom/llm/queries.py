"""Predefined queries that run the text operators on a dataset. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, length, sha2, size

from landloom.llm import (
    fuzzy_lines,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sentence_pieces,
    site_templates,
    spot_signatures,
    toxicity,
)
from landloom.llm.expressions import null_to_empty, words
from landloom.llm.tables import read_table, tokenizer_file
from landloom.operators.joins import lookup_join

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# The toxicity tagger's holdout split (25% of documents) and the minimum score flagged as toxic.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXIC_FROM = 0.3

PIECE_COLUMNS = (
    "doc_id start length ids_crc32 doc_tokens sequence_id offset bucket".split()
)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and a digest of each result."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(docs, tokenizer_file(PIECE_MODEL)).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text as a single line, with the site template removed."""
    extracted_df = site_templates.extract_text(
        read_table(spark, data_dir, "pages"), separator=" "
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def spot_signature_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical fingerprints and count the other groups at least 80% similar."""
    members_df, edges_df = spot_signatures.match(
        read_table(spark, data_dir, "documents")
    )
    degrees_df = (
        edges_df.selectExpr("explode(array(a, b)) AS class_id")
        .groupBy("class_id")
        .count()
    )
    joined_df = lookup_join(members_df, degrees_df, ["class_id"], "left")
    return joined_df.selectExpr("doc_id", "class_id", "nvl(count, 0) AS n_links")


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity tagger on 75% of the documents, then score and tag all of them."""
    docs = read_table(spark, data_dir, "documents")
    tagger = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return toxicity.score(docs, tagger).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_FROM}D) AS predicted",
        "size(spans) AS n_spans",
        "to_json(spans) AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose four-word shingles have Jaccard similarity >= 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(docs, shingle_words=4).drop("n_rows")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after line filtering."""
    assessed_df = quality.assess_quality(read_table(spark, data_dir, "documents"))
    summary_columns = {
        "n_lines_removed": size("line_faults"),
        "cleaned_chars": length("text"),
    }
    return assessed_df.withColumns(summary_columns).drop("line_faults", "text")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    deduplicated_df = fuzzy_lines.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into training sequences of up to 4096 tokens; report a checksum of each."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.tokenize_and_split(docs, tokenizer_file(WORD_TOKENIZER))
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.bucket_by_length(checksums_df).select(PIECE_COLUMNS)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; report a digest of the remainder."""
    deduplicated_df = repeated_passages.find_repeats(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(array_join(words(null_to_empty("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
