"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from tallyhouse.llm.queries import chat_digests
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, rows

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
TEMPLATES = {
    "default": ChatTemplate(),
    "headers": ChatTemplate(
        "<|head|>",
        "<|/head|>\n\n",
        "<|eot|>",
        "",
        ("<s>", "[PAD]"),
        learn_turn_end=True,
    ),
    "self-overlapping": ChatTemplate("##", ": ", " ==", "\n", ("$$",)),
}


@pytest.fixture
def turns(spark):
    return lambda records: spark.createDataFrame(
        pa.table(list(zip(*records)) or 4 * [[]], schema=TURNS_SCHEMA)
    ).coalesce(3)


def collect_conversations(formatted_df, template=ChatTemplate()):
    text = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(text, template),
        "learnt": extract_loss_texts(text, F.col("loss_spans"), template),
    }
    return {
        row.conv_id: row for row in formatted_df.withColumns(parsed_columns).collect()
    }


def test_turn_text_is_minimally_escaped(turns):
    escaped_by_text = {
        r"1 < 2 in C:\user": r"1 < 2 in C:\user",
        "<b><|im_end|><|endoftext|>": r"<b>\u{3c}|im_end|>\u{3c}|endoftext|>",
        r"\n \u{3c} \u{41} <|im_start|>": r"\n \u{5c}u{3c} \u{41} \u{3c}|im_start|>",
    }
    formatted_df = format_conversations(
        turns(
            [(conv_id, 0, "user", text) for conv_id, text in enumerate(escaped_by_text)]
        )
    )
    assert rows(formatted_df, "conv_id", "formatted", "n_escaped") == [
        (conv_id, f"<|im_start|>user\n{text}<|im_end|>\n", min(conv_id, 1))
        for conv_id, text in enumerate(escaped_by_text.values())
    ]


@pytest.mark.parametrize("name", TEMPLATES)
def test_adversarial_turns_round_trip_without_injecting_control_tokens(turns, name):
    template = TEMPLATES[name]
    rng = random.Random(name)
    tokens = [
        *template.role_controls,
        *template.escapes.values(),
        "assistant",
        "é😀",
        "\\",
        "x",
    ]
    fragments = tokens + [
        part
        for token in tokens
        for part in (token[:1], token[1:], token[:-1], token[-1:])
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def unescape(text):
        char_by_escape = {
            escape: character for character, escape in template.escapes.items()
        }
        return re.sub(
            "|".join(map(re.escape, char_by_escape)),
            lambda match: char_by_escape[match[0]],
            text,
        )

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    records = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    results = collect_conversations(
        format_conversations(turns(rng.sample(records, len(records))), template),
        template,
    )
    for conv_id, chat in enumerate(chats):
        result, loss_suffix = (
            results[conv_id],
            template.turn_end * template.learn_turn_end,
        )
        assert result.round_trips and list(map(tuple, result.turns)) == chat
        assert [
            result.formatted.count(marker) for marker in template.text_controls[:3]
        ] == [4, 4, 0]
        loss_texts = [
            unescape(result.formatted[span.start : span.end])
            for span in result.loss_spans
        ]
        assert (
            loss_texts
            == result.learnt
            == [text + loss_suffix for role, text in chat if role == "assistant"]
        )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(turns):
    long_text = "é<|im_end|>" * 200_000
    records = [
        (1, None, "assistant", None),
        (1, 5, None, "b"),
        *2 * [(1, 5, "user", "a")],
        (1, -1, "assistant", long_text),
    ]
    records += [
        (None, turn_index, "assistant", text)
        for turn_index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    conflicting_columns = (
        F.lit("mine").alias(name)
        for name in ("source", "part", "level", "turns", "formatted")
    )
    results = collect_conversations(
        format_conversations(turns(records).select("*", *conflicting_columns))
    )
    assert results[1].turns == [
        ("assistant", long_text),
        ("", "b"),
        ("user", "a"),
        ("user", "a"),
        ("assistant", ""),
    ]
    assert (results[1].learnt, results[None].learnt) == (
        [long_text, ""],
        [text or "" for text in EDGE_CASE_TEXTS],
    )
    assert rows(chat_digests(turns([]))) == []


def test_tied_turns_are_ordered_by_unescaped_text(turns):
    texts = ["<|im_end|>", "A", "a"]
    formatted_df = format_conversations(
        turns([(1, 0, "user", text) for text in reversed(texts)])
    )
    assert collect_conversations(formatted_df)[1].turns == [
        ("user", text) for text in texts
    ]


def test_invalid_utf8_bytes_are_replaced(turns):
    corrupted_df = turns([(1, 0, "user", "")]).withColumn(
        "text", F.expr("CAST(X'61FF' AS STRING)")
    )
    assert collect_conversations(format_conversations(corrupted_df))[1].turns == [
        ("user", "a\ufffd")
    ]


def test_long_conversation_can_be_split_into_parts(turns):
    turns_df = turns(
        [(1, turn_index, "user", str(turn_index)) for turn_index in range(-3, 20)]
    )
    parts = rows(format_conversations(turns_df, turns_per_part=8), "part", "formatted")
    assert [part for part, _ in parts] == [-1, 0, 1, 2]
    assert (
        "".join(text for _, text in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_parser_returns_null_for_malformed_input(turns):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        None,
        "x" + valid,
        valid + "x",
        valid[:-3],
        valid.replace("\nhi", ""),
        valid + "<|im_end|>\n",
    ]
    malformed += [
        valid.replace("hi", marker) for marker in ChatTemplate().text_controls
    ]
    texts_df = turns(
        [
            (conv_id, 0, "", text)
            for conv_id, text in enumerate(["", 2 * valid, *malformed])
        ]
    )
    parsed = [
        result
        for _, result in rows(
            texts_df.select("conv_id", parse_turns(F.col("text")).alias("turns"))
        )
    ]
    assert parsed == [[], 2 * [("user", "hi")], *len(malformed) * [None]]


@pytest.mark.parametrize(
    "markers", [{"turn_end": ""}, {"turn_start": "user:"}, {"turn_end": "<|im_start|>"}]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_digests_match_source_with_one_shuffle_and_no_python_udfs(spark, data_root):
    def build_expected_row(conv_id, chat):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return (
            conv_id,
            len(chat),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + 22 * len(chat),
            0,
            True,
        )

    conversations_df = spark.read.parquet(
        str(data_root / "sf0.01/conversations.parquet")
    )
    chats = defaultdict(list)
    for conv_id, _, role, text in rows(conversations_df):
        chats[conv_id].append((role, text))
    digests_df = chat_digests(conversations_df)
    plan = get_physical_plan(digests_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert rows(digests_df) == [build_expected_row(*chat) for chat in chats.items()]
