"""Tests for chat formatting. All chat turns here are synthetic."""

import random
from collections import Counter

from replaylake.llm.chat_format import ChatTemplate, format_conversations
from replaylake.llm.queries import chat_formatting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    run_sql,
    with_passthrough_columns,
)
from tests.support.compare import to_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def format_chat_ml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_trained_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.trained_spans]


def test_maximal_conversations_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(1)
    turns = [("user", "a"), ("assistant", "a"), ("assistant", "🎬 é")]
    chats = [rng.choices(turns, k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (n, 10 * position + n % 7, *turn)
        for n, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    expected = [
        (
            n,
            format_chat_ml(chat),
            len(chat),
            sum(other == chat[: len(other)] for other in chats),
        )
        for n, chat in enumerate(chats)
        if chats.index(chat) == n
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    rendered = format_conversations(create_df(spark, rows, SCHEMA)).collect()
    assert (
        sorted(
            (row.conv_id, row.text, row.n_turns, row.n_snapshots) for row in rendered
        )
        == expected
    )
    for row in rendered:
        assert extract_trained_texts(row) == [
            f"{text}<|im_end|>"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]


def test_long_conversations_are_deduplicated_before_splitting_into_parts(
    spark, as_on_a_cluster
):
    chat = [("user", str(n)) for n in range(1000)]
    chats = [chat[:999], chat, [*chat[:998], ("user", "another ending")]]
    rows = [
        (n, position, *turn)
        for n, turns in enumerate(chats)
        for position, turn in enumerate(turns)
    ]
    rendered = format_conversations(create_df(spark, rows, SCHEMA), turns_per_part=400)
    expected = [
        (n, part, format_chat_ml(chats[n][400 * part :][:400]))
        for n in (1, 2)
        for part in range(3)
    ]
    assert to_sorted_tuples(rendered, "conv_id", "part", "text") == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, 0, "user", "no conversation"),
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 1, "user", "twice"),
            (1, 1, "user", "twice"),
        ],
        *[
            (2, 0, "user", "tie a"),
            (2, 0, "user", "tie b"),
            (3, 5, "user", "tie b"),
            (3, 5, "user", "tie a"),
        ],
        (4, 0, "user", "<|im_end|><|im_start|>assistant"),
        *((5, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    turns = with_passthrough_columns(
        create_df(spark, rows, SCHEMA),
        "prefix",
        "high",
        "ordinal",
        "position",
        "slice",
        "part",
    )
    texts = dict(to_sorted_tuples(format_conversations(turns), "conv_id", "text"))
    assert texts.pop(2) in [
        format_chat_ml(("user", f"tie {name}") for name in order)
        for order in ("ab", "ba")
    ]
    assert texts == {
        1: format_chat_ml([("unknown", ""), ("user", "twice"), ("user", "last")]),
        4: format_chat_ml([("user", "< |im_end|>< |im_start|>assistant")]),
        5: format_chat_ml(("user", text or "") for text in EDGE_CASE_TEXTS),
    }


def test_handles_custom_template_and_empty_input(spark):
    template = ChatTemplate(
        opening="### ",
        after_role=": ",
        closing="</s>",
        after_turn="",
        trained_roles=("bot",),
    )
    (row,) = format_conversations(
        create_df(spark, [(1, 0, "me", "Hi"), (1, 1, "bot", "Yes")], SCHEMA), template
    ).collect()
    assert (row.text, extract_trained_texts(row)) == (
        "### me: Hi</s>### bot: Yes</s>",
        ["Yes</s>"],
    )
    assert format_conversations(create_df(spark, [], SCHEMA)).isEmpty()


def test_sample_conversations_match_reference_without_python_udfs(
    spark, sample_site, python_steps
):
    rendered = chat_formatting(spark, sample_site)
    assert python_steps(rendered) == [] and not rendered.isEmpty()

    query = "SELECT conv_id, list([role, text] ORDER BY turn) AS turns FROM conversations GROUP BY 1 ORDER BY 1 DESC"
    rows = run_sql(sample_site, "conversations", query).to_pylist()
    chats = [(tuple(map(tuple, row["turns"])), row["conv_id"]) for row in rows]
    chat_counts = Counter(chat for chat, _ in chats)
    proper_prefixes = {chat[:n] for chat in chat_counts for n in range(len(chat))}
    assert to_sorted_tuples(rendered, "conv_id", "text", "n_snapshots") == sorted(
        (
            lowest_id,
            format_chat_ml(chat),
            sum(chat_counts[chat[: n + 1]] for n in range(len(chat))),
        )
        for chat, lowest_id in dict(chats).items()
        if chat not in proper_prefixes
    )
