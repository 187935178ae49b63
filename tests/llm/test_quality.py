"""Test line rules on handwritten cases and document metrics against a Python reference."""

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from landloom.llm import quality
from tests.llm import samples
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support.compare import assert_same_rows

# Synthetic lines, each mapped to the first rule it violates (None if it passes).
LINES = {
    "Home | About us | Contact": "navigation",
    "News » World » Europe.": "navigation",
    "Buy### now$$$ for%%% less&&& today.": "symbols",
    "WOW!! THIS!! IS!! BIG!!": "shouting",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "It It It is is is so so so.": "stutter",
    "No, no, no, that that is is what he had had in the theatre.": None,
    "Read more": "fragment",
    "Yes.": None,
    "It costs $5 & tax.": None,
    "She asked, “Really?”": None,
    "这是一个句子。": None,
    "a long line of prose that merely lacks its final full stop": None,
    "   ": None,
}


def compute_quality_metrics(text):
    words = samples.WORD.findall(text)
    lines = [line for line in text.split("\n") if samples.WORD.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_each_line_rule_flags_expected_lines(documents):
    result_df = documents(enumerate(LINES)).select(
        "text", quality.first_line_violation(col("text"))
    )
    assert dict(result_df.collect()) == LINES


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(documents):
    rng = random.Random(0)
    rows = samples.make_edge_case_rows() + [
        (200, "echo " * 30_000),
        (201, "a " * 8),
        (202, "a " * 9),
    ]
    rows += [(300 + n, " ".join(rng.choices(["a", "b\n"], k=n))) for n in range(60)]
    actual = [row[:7] for row in quality.assess_quality(documents(rows)).collect()]
    assert_same_rows(
        actual,
        [(doc_id, *compute_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_clean_removes_flagged_lines_and_drops_low_quality_documents(documents):
    body = samples.make_prose(1)
    menu = " | ".join(samples.words(2, 200))
    docs_df = documents(
        [
            (1, f"Home | News | Shop\n{body}\n\nRead more"),
            (2, f"{menu}\n{body}"),
            (3, None),
        ]
        + [(4, "Too short."), (None, body), (None, body)]
    )
    expected = [(1, body + "\n"), (None, body), (None, body)]
    assert quality.clean(docs_df).columns == docs_df.columns
    assert_same_rows(
        quality.clean(docs_df).collect(),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_filter_decisions_agree_with_quality_labels(spark, sample_folder):
    assessed_df = quality.assess_quality(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_clean_avoids_udfs_and_shuffles_and_handles_empty_input(
    spark, documents, sample_folder
):
    cleaned_df = quality.clean(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    assert not re.search(
        "Python|Arrow|Exchange", str(cleaned_df._jdf.queryExecution().executedPlan())
    )
    assert quality.clean(documents([])).collect() == []
