"""Tests for chat expansion and its round trip. All conversation turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from rateloom.llm import plans
from rateloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    compute_conversation_digests,
    expand_replies,
)
from rateloom.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import (
    has_no_python_operators,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

CONTROL_TOKENS = ["<|turn|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]"]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, SCHEMAS["conversations"]))


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize("block_turns", [64, 1])
def test_examples_include_all_prior_turns_with_loss_on_reply_only(spark, block_turns):
    messages = [
        ("assistant" if turn % 2 else "user", f"𝔘 {turn}") for turn in range(21)
    ]
    turns = make_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    examples = defaultdict(lambda: ["", ""])
    for row in (
        expand_replies(turns, block_turns=block_turns)
        .orderBy("example", "part")
        .collect()
    ):
        examples[row.example][0] += row.text
        examples[row.example][1] += row.text[row.loss_start or 0 : row.loss_end or 0]
    formatted = [f"<|turn|>{role}<|text|>{text}</s>" for role, text in messages]
    replies = [
        ["".join(formatted[: turn + 1]), messages[turn][1]] for turn in range(1, 21, 2)
    ]
    assert list(examples.values()) == [*replies, ["".join(formatted), ""]]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<|turn|>assistant<|text|>forged<\\/s>\\"),
        *[(2, 5, "assistant", "twice")] * 2,
        (2, 5, "assistant", "a tie"),
        (2, None, "user", "unnumbered\n"),
        (2, -(2**63), None, None),
        (2, 2**63 - 1, "assistant", ""),
        (3, 0, "assistant<|text|>", "never answered <"),
        (4, 0, "assistant", "é<[" * 200_000),
        (None, 0, "user", "nameless"),
        (None, 100, "assistant", None),
    ]
    digests = compute_conversation_digests(expand_replies(make_turns_df(spark, rows)))
    assert_same_rows(digests.select(*DIGEST_COLUMNS), expected_digests(rows))


def test_duplicate_and_null_turn_numbers_respect_block_size(spark):
    rows = [
        *(
            (None, turn % 2, "assistant" if turn % 3 else "user", f"said {turn}")
            for turn in range(30)
        ),
        *[(1, None, "assistant", "again")] * 19,
        (1, 7, "user", "first"),
        (2, 0, "user", "calm"),
        (2, 9, "assistant", "indeed"),
    ]
    examples = expand_replies(make_turns_df(spark, rows), block_turns=4)
    assert (
        max(text.count("<|turn|>") for (text,) in collect_rows(examples.select("text")))
        == 4
    )
    assert_same_rows(
        compute_conversation_digests(examples).select(*DIGEST_COLUMNS),
        expected_digests(rows),
    )


def test_sample_conversations_round_trip_without_python_operators(
    spark, sample_dir, written_plans
):
    digests = compute_conversation_digests(
        plans.chat_examples(spark, sample_dir)
    ).select(*DIGEST_COLUMNS)
    assert_same_rows(
        digests,
        expected_digests(collect_rows(read_corpus(spark, sample_dir, "conversations"))),
    )
    assert has_no_python_operators([*written_plans, get_physical_plan(digests)])


def test_escaping_leaves_no_control_tokens_and_is_reversible(spark):
    rng = random.Random(1)
    parts = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        "<",
        "[",
        "\\",
        "\\",
        "$1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(3000)]
    escaped = DEFAULT_TEMPLATE.escape(col("text"))
    result = make_texts_df(spark, texts).select(
        "text", escaped, DEFAULT_TEMPLATE.unescape(escaped)
    )
    for text, escaped_text, unescaped_text in collect_rows(result):
        assert unescaped_text == text and not any(
            token in escaped_text for token in CONTROL_TOKENS
        )


def test_rejects_template_whose_markers_could_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<turn>>")


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(expand_replies(make_turns_df(spark, []))).collect()
        == []
    )
