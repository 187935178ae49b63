"""Test the text queries against their reference SQL on sample data and edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landloom.llm import queries, queries_sql
from tests.llm import samples
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(sample_folder, tmp_path_factory):
    sample = pq.read_table(f"{sample_folder}/documents.parquet")
    edge_cases = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate(2 * samples.EDGE_CASE_TEXTS)
    ]
    folder = tmp_path_factory.mktemp("texts")
    combined = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    pq.write_table(combined, folder / "documents.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "line_quality", "repeated_passage_removal"]
)
def test_query_matches_reference_sql(spark, folder, name):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = conn.sql(getattr(queries_sql, name.upper())).fetchall()
    assert_same_rows(getattr(queries, name)(spark, folder).collect(), expected)
