"""Test conversation deduplication and chat template rendering. All turns are synthetic."""

import random

from airtally.llm.chat import ChatTemplate, format_chats
from tests.llm.corpora import sort_rows, collect_sorted, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("[", ":", "]", "a")


def render_compact(turns):
    return "".join(f"[{role}:{text}]" for role, text in turns)


def test_removes_only_duplicate_and_prefix_conversations(spark):
    rng = random.Random(6)
    chats = {
        conv_id: [
            (rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 5))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id + 1500 * index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    contents = list(chats.values())
    expected = [
        (conv_id, len(turns), contents.count(turns), render_compact(turns))
        for conv_id, turns in chats.items()
        if contents.index(turns) == conv_id
        and not any(other[: len(turns)] == turns != other for other in contents)
    ]
    actual = format_chats(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), COMPACT_TEMPLATE
    )
    assert collect_sorted(
        actual.select("conv_id", "n_turns", "copies", "text")
    ) == sort_rows(expected)


def test_loss_spans_cover_assistant_text_and_end_marker(spark):
    rows = [
        (1, 0, "user", "Grüße 🙂"),
        (1, 1, "assistant", "Hallo"),
        (2, 0, "user", "Grüße 🙂"),
    ]
    [chat] = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.text == (
        "<|im_start|>user\nGrüße 🙂<|im_end|>\n<|im_start|>assistant\nHallo<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.learned_spans] == [
        "Hallo<|im_end|>\n"
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "u", "twice"),
        (1, 0, "u", "twice"),
        (1, None, "a", "last"),
        (1, 7, None, None),
        (2, -3, "u", "tied"),
        (2, -3, "a", "tied"),
        (3, 0, "u", long_text),
        (4, 0, "u", long_text + "!"),
        (5, 0, "u", ""),
        (6, 0, "u", None),
        (None, 0, "u", "stray"),
    ]
    actual = format_chats(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA)), COMPACT_TEMPLATE
    )
    assert collect_sorted(actual.select("conv_id", "copies", "text")) == [
        (1, 1, "[u:twice][unknown:][a:last]"),
        (2, 1, "[a:tied][u:tied]"),
        (3, 1, f"[u:{long_text}]"),
        (4, 1, f"[u:{long_text}!]"),
        (5, 2, "[u:]"),
    ]


def test_splits_long_conversation_into_parts_and_drops_its_prefix(spark):
    turns = [("ua"[index % 2], str(index)) for index in range(300)]
    rows = [(1, index, *turn) for index, turn in enumerate(turns[:230])]
    rows += [(2, 3 * index + 50, *turn) for index, turn in enumerate(turns)]
    actual = format_chats(
        spark.createDataFrame(rows, SCHEMA), COMPACT_TEMPLATE, part_turns=100
    )
    assert collect_sorted(actual.select("conv_id", "part", "text")) == [
        (2, part, render_compact(turns[100 * part : 100 * part + 100]))
        for part in range(3)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).isEmpty()
