"""End-to-end tests that chain the text CLI commands through folders on disk."""

import json

import pytest
from pyspark.errors import AnalysisException

from landloom.llm.cli import main
from landloom.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from landloom.llm.tables import tokenizer_file
from tests.llm import samples


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, source, output, *options):
        main([name, f"{tmp_path}/{source}", f"{tmp_path}/{output}", *map(str, options)])
        return spark.read.parquet(f"{tmp_path}/{output}").collect()

    return run_command


def test_converts_pages_to_token_ids_and_sequences(spark, run, tmp_path):
    article = samples.make_sentence("article", 60)
    pages = [
        (1, "http://a.example/", f"<p>{article}</p>"),
        (2, None, "<p>Too short.</p>"),
    ]
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages")

    assert len(run("extract", "pages", "docs")) == 2
    assert len(run("clean", "docs", "clean", "--max-lost-share", 0.2)) == 1
    model_args = "--model", tokenizer_file(PIECE_MODEL)
    run("encode", "clean", "ids", *model_args)
    assert run("decode", "ids", "decoded", *model_args) == [(1, article)]
    pack_args = "--tokenizer", tokenizer_file(WORD_TOKENIZER), "--max-length", 16
    assert (
        max(chunk.length for chunk in run("pack", "clean", "sequences", *pack_args))
        == 16
    )


def test_formats_chats_and_refuses_to_overwrite_output(spark, run, tmp_path):
    # Synthetic test data.
    records = [
        (1, 0, json.dumps({"prompt": "Hi", "completion": "Hello"})),
        (2, 0, '{"other": 1}'),
    ]
    records_df = spark.createDataFrame(
        records, "conv_id bigint, position bigint, record string"
    )
    records_df.write.parquet(f"{tmp_path}/records")

    ((_, _, text, (span,)),) = run("format-chats", "records", "chats")
    assert text[span.start : span.end] == "Hello"
    layouts = {row.layout for row in run("chat-schemas", "records", "schemas")}
    assert layouts == {"prompt_completion", None}
    with pytest.raises(AnalysisException, match="already exists"):
        run("chat-schemas", "records", "chats")


def test_missing_model_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["encode", "docs", "ids"])
    assert "--model" in capsys.readouterr().err
