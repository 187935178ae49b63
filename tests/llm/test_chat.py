"""Tests for chat layout detection and the chat template. All conversations are synthetic."""

import json
import random

from landloom.llm import chat_layouts, chat_template
from tests.llm import samples
from tests.support.compare import assert_same_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]

RECORDS = [
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"id": 1}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"system": "Add.", "instruction": "Sum", "input": "1 2", "output": 3},
        "instruction_output",
        [("system", "Add."), ("user", "Sum\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"type": "text", "text": "Hi"}]},
                {"role": "assistant", "content": "Hello"},
                {"role": None, "content": None},
            ]
        },
        "messages",
        [*EXCHANGE, ("", "")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "parts",
        EXCHANGE[1:],
    ),
    ({"question": "Hi", "answer": None}, "question_answer", EXCHANGE[:1]),
    ({"role": "tool", "text": "half \ud83d"}, "turn", [("tool", "half ?")]),
    ({"title": "No chat"}, None, []),
    ([1, 2], None, []),
]


def make_records_df(spark, records):
    rows = [(conv_id, 0, record) for conv_id, record in enumerate(records)]
    df = spark.createDataFrame(rows, "conv_id bigint, position bigint, record string")
    return df.selectExpr("*", "1 AS turns", "2 AS layout", "3 AS text")


def render_conversations(spark, rows, **options):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, position bigint, role string, text string"
    )
    with_conflicting_columns = turns.selectExpr(
        "*", "0 AS step", "1 AS part", "2 AS head", "3 AS n_chars"
    )
    return chat_template.render(with_conflicting_columns, **options).select(
        "*",
        chat_template.parse_turns("text").alias("turns"),
        chat_template.extract_loss_texts("text", "loss_spans").alias("loss"),
    )


def test_parses_each_layout_into_canonical_turns(spark):
    records = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        "{cut",
        "[" * 100_000,
    ]
    actual = sorted(
        chat_layouts.detect_layouts(make_records_df(spark, records)).collect()
    )
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, [])] * 4
    assert [(row.layout, row.turns) for row in actual] == expected


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    records = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": 3}, {}]}',
        '{"a": {"b": 1}}',
    ]
    summary = chat_layouts.summarize_schemas(make_records_df(spark, records)).drop(
        "fingerprint"
    )
    assert_same_rows(summary.collect(), [(None, 2, 0), (None, 1, 2)])


def test_extracts_turns_with_custom_layout(spark):
    custom_layout = chat_layouts.Layout(
        "own", ("q.text",), (chat_layouts.FixedRoleTurn("user", ("q.text",)),)
    )
    turns = chat_layouts.extract_turns(
        make_records_df(spark, ['{"q": {"text": "Hi"}}']), [custom_layout]
    )
    assert_same_rows(turns.collect(), [(0, 0, 0, "user", "Hi")])


def test_renders_template_and_loss_mask(spark):
    row = render_conversations(
        spark, [(1, 1, "assistant", "</s> é"), (1, 0, "user", "a\\b")]
    ).first()
    assert row.text == (
        "<|im_start|>user\na\\\\b<|im_end|>\n<|im_start|>assistant\n<\\/s> é<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\/s> é"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        chat_template.OPEN,
        chat_template.CLOSE,
        *"\\\n<|[x🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    rows = [
        (rng.choice([None, *range(30)]), rng.choice([None, 0, 1, 2]), role, text)
        for text in [*texts, *samples.EDGE_CASE_TEXTS, samples.make_prose("long", 2000)]
        for role in [rng.choice(["user", "assistant", None, rng.choice(texts)])]
    ]
    rows += rows[:20]
    expected, actual = {}, {}
    for row in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    for row in render_conversations(spark, rows).orderBy("part").collect():
        actual.setdefault(row.conv_id, []).extend(row.turns)
        assert row.loss == [text for role, text in row.turns if role == "assistant"]
        stripped_text = row.text.replace(chat_template.OPEN, " ").replace(
            chat_template.CLOSE, " "
        )
        assert not any(
            control in stripped_text for control in chat_template.CONTROL_STRINGS
        )
    assert actual == expected


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, position, "user", str(position)) for position in range(25)]
    parts = (
        render_conversations(spark, rows, positions_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [10, 10, 5]


def test_handles_empty_input(spark):
    assert (
        chat_template.render(
            chat_layouts.extract_turns(make_records_df(spark, []))
        ).collect()
        == []
    )
