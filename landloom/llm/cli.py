"""CLI for the text operators. Each command reads a Parquet table and writes a new one."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landloom.llm import (
    chat_layouts,
    chat_template,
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
from landloom.session import build_session


def extract(pages: DataFrame) -> DataFrame:
    """Extract the article text of pages (page_id, url, html) into documents."""
    return site_templates.extract_text(pages).withColumnRenamed("page_id", "doc_id")


def clean(
    docs: DataFrame, max_lost_share: float = quality.Rules.max_lost_share
) -> DataFrame:
    """Remove menu, boilerplate and noise lines, and drop documents that lose too much text."""
    return quality.clean(docs, quality.Rules(max_lost_share=max_lost_share))


def dedup_lines(docs: DataFrame, radius: int = 5, percent: int = 80) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence."""
    return fuzzy_lines.dedup_lines(docs, radius, percent)


def dedup_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Deduplicate documents at a shingle similarity threshold of 0.8, keeping one per cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words)


def dedup_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return repeated_passages.remove_repeats(docs, width)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Compute the spot signatures of every document."""
    return spot_signatures.fingerprint(docs)


def score_toxicity(docs: DataFrame, labels: str) -> DataFrame:
    """Train a model on a table of labels (doc_id, toxic), then score and tag every document."""
    return toxicity.score(
        docs, toxicity.train(docs, docs.sparkSession.read.parquet(labels))
    )


def chat_schemas(records: DataFrame) -> DataFrame:
    """Count chat records (conv_id, position, record) by JSON schema, and report unknown schemas."""
    return chat_layouts.summarize_schemas(records)


def format_chats(records: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render JSON chats (conv_id, position, record) as training text with a loss mask."""
    return chat_template.render(chat_layouts.extract_turns(records), trained_role)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode text as token ids with a SentencePiece model."""
    return sentence_pieces.encode(docs, model)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Decode token ids back to text with a SentencePiece model."""
    return sentence_pieces.decode(encoded, model)


def pack(
    docs: DataFrame, tokenizer: str, max_length: int = 4096, end_id: int = 2
) -> DataFrame:
    """Tokenize documents and split them into numbered sequences with power-of-two lengths."""
    return packing.bucket_by_length(
        packing.tokenize_and_split(docs, tokenizer, max_length, end_id)
    )


COMMANDS = (
    extract,
    clean,
    dedup_lines,
    dedup_documents,
    dedup_passages,
    fingerprint,
    score_toxicity,
    chat_schemas,
    format_chats,
    encode,
    decode,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fail without overwriting if the output already exists."""
    parser = argparse.ArgumentParser(prog="landloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _configure_subparser(subparsers.add_parser(name, help=command.__doc__), command)
    options = vars(parser.parse_args(argv))
    command, source, output = map(options.pop, ("command", "source", "output"))

    spark = SparkSession.getActiveSession() or build_session()
    command(spark.read.parquet(source), **options).write.parquet(output)


def _configure_subparser(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each parameter after the input DataFrame, required if it has no default."""
    parser.add_argument("source", help="the Parquet table to read")
    parser.add_argument("output", help="the Parquet table to create")
    for parameter in list(
        inspect.signature(command, eval_str=True).parameters.values()
    )[1:]:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=parameter.annotation,
            required=is_required,
            default=parameter.default,
            help="a path" if is_required else "by default %(default)s",
        )
    parser.set_defaults(command=command)
