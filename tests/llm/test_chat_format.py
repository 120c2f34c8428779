"""Tests for chat layouts, templates and loss masks. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from staywise.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    audit_formatted_chats,
    run_format_chats,
)
from staywise.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    normalize_turns,
    collect_turns,
    build_schema_catalog,
)
from staywise.llm.corpus import TABLE_SCHEMAS
from staywise.operators.rows import literal_table
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import assert_rows_equal

CONVERSATION = [
    {"role": "user", "text": "Hi\n\nthere"},
    {"role": "assistant", "text": "Yes?"},
]
USER_MESSAGE = {"role": "user", "content": "Hi\n\nthere"}
RECORDS = {
    "messages": {
        "messages": [
            USER_MESSAGE,
            {"role": "assistant", "content": [{"text": "Yes"}, {"text": "?"}]},
        ],
        "id": 1,
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi\n\nthere"},
            {"from": "gpt", "value": "Yes?"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi\n\nthere"}]},
            {"role": "model", "parts": "Yes?"},
        ]
    },
    "request_log": {
        "request": {"messages": [USER_MESSAGE]},
        "response": {"message": {"content": "Yes?"}},
    },
    "instruction": {
        "instruction": "Hi",
        "input": "there",
        "output": "Yes?",
        "system": None,
    },
    "instruction_context": {
        "instruction": "Hi",
        "context": "there",
        "response": "Yes?",
    },
    "prompt_completion": {"prompt": "Hi\n\nthere", "completion": "Yes?"},
    "prompt_response": {"prompt": "Hi\n\nthere", "response": "Yes?"},
}


def records(spark, texts):
    return literal_table(spark, enumerate(texts), "conv_id bigint, record string")


def test_all_layouts_normalize_to_same_turns(spark):
    assert RECORDS.keys() == LAYOUTS.keys()
    normalized = normalize_turns(records(spark, map(json.dumps, RECORDS.values())))
    assert_rows_equal(
        normalized.select("layout", "turns"), [(name, CONVERSATION) for name in RECORDS]
    )


def test_schema_fingerprint_uses_nested_paths_and_ignores_order_and_values(spark):
    texts = [
        '{"q":{"text":"a"},"l":[{"x":1},{"x":2}]}',
        '{"l":[{"x":3}],"q":{"text":1}}',
        '{"q.text":"a"}',
    ]
    catalog = build_schema_catalog(
        records(spark, texts), {"own": [Turn("user", ("q.text",))]}
    )
    assert_rows_equal(
        catalog.drop("fingerprint"),
        [(["l", "l[].x", "q", "q.text"], 2, "own"), (["q\\.text"], 1, None)],
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "[INST]",
        "[/INST]",
        "<|turn|>",
        "<|text|>",
        "/s>",
        "<\\/s>",
        "$1",
        *"<[\\\n😀\x00",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    chats += [[("assistant", "long </s>" * 200_000)], [("assistant", "turn")] * 3_000]
    texts = (
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    )
    formatted = format_chats(records(spark, texts))

    expected_rows = []
    for conv_id, chat in enumerate(chats):
        turns_text = "".join(f"{role}\n{text}\n" for role, text in chat)
        target_text = "".join(text for role, text in chat if role == "assistant")
        turns_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, target_text)
        )
        expected_rows.append(
            (conv_id, len(chat), turns_digest, len(target_text), target_digest)
        )
    assert_rows_equal(
        audit_formatted_chats(formatted).drop("formatted_chars", "layout"),
        expected_rows,
    )
    for conv_id, text in formatted.select("conv_id", "formatted").collect():
        assert (
            text.count("</s>") == text.count("<|turn|>") == len(chats[conv_id])
            and "[INST]" not in text
        )
    assert "Python" not in get_physical_plan(formatted)


def test_handles_malformed_records_and_column_name_collisions(spark):
    texts = [
        None,
        "",
        "[1]",
        '{"prompt": "cut',
        '{"other": 1}',
        *['{"prompt": null, "completion": ""}'] * 2,
    ]
    formatted = format_chats(
        with_colliding_columns(
            records(spark, texts), "layout", "turns", "paths", "parsed"
        )
    )
    valid_row = (
        "prompt_completion",
        "<|turn|>user<|text|></s><|turn|>assistant<|text|></s>",
        *COLLIDING_COLUMN_NAMES,
    )
    assert_rows_equal(
        formatted.select("layout", "formatted", *COLLIDING_COLUMN_NAMES),
        [(None, None, *COLLIDING_COLUMN_NAMES)] * 5 + [valid_row] * 2,
    )
    assert_rows_equal(format_chats(records(spark, [])), [])


def test_collects_rows_in_turn_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
    ]
    chats = collect_turns(
        literal_table(
            spark, [*rows, (None, 0, "user", "x")], TABLE_SCHEMAS["conversations"]
        )
    )
    assert_rows_equal(
        chats.select("conv_id", "turns.text"),
        [(1, ["a", "a", "b", "", "last"]), (None, ["x"])],
    )


def test_formats_jsonl_files_with_assistant_only_loss_mask(spark, tmp_path):
    (tmp_path / "chats.jsonl").write_text(
        '{"system": "Be brief.", "prompt": "Hi", "response": "a<s>"}\nnot JSON\n'
    )
    chats = run_format_chats(spark, str(tmp_path))
    target_text = DEFAULT_TEMPLATE.trained_text(F.col("segments"))
    assert_rows_equal(
        chats.select(target_text, "record"), [("a<s>", None), (None, "not JSON")]
    )


@pytest.mark.parametrize(
    "markers",
    [{"begin": "###"}, {"separator": "\n"}, {"end": "<|text|>"}, {"end": "<\\s>"}],
)
def test_rejects_markers_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
