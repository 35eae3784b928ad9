"""Tests for chat windowing. All chat turns, including the turn injection attempts, are synthetic."""

import random
from itertools import accumulate, compress, groupby

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapcube.llm import sections
from gapcube.llm.chat_template import CHATML, ChatTemplate
from gapcube.llm.chat_windows import (
    WindowLimits,
    Turn,
    build_chat_windows,
    choose_spans,
    extract_loss_texts,
    extract_new_turns,
)
from gapcube.llm.queries import get_tokenizer_path
from tests.llm.corpus import TURN_SCHEMA, documents, random_text
from tests.support import collect_sorted

VOCABULARY_FILE = "byte_bpe_50k.json"
ADVERSARIAL_FRAGMENTS = [
    "\\",
    "#",
    "##",
    "### ",
    "</turn>",
    "</turn",
    ">\n",
    ":\n",
    "$1",
    "<|endoftext|>",
    *CHATML.controls,
]


def get_window_spans(
    roles: str, sizes: list[int], budget: WindowLimits
) -> list[tuple[str, str]]:
    """Return each window's (repeated, new) zero-based turn indices, given the turns' role initials and token counts."""
    turns = [
        Turn(end - size, end, role == "s", role == "a", str(turn_idx), None, None, None)
        for turn_idx, (role, size, end) in enumerate(
            zip(roles, sizes, accumulate(sizes), strict=True)
        )
    ]
    return [
        tuple("".join(turn.text for turn in part) for part in window)
        for window in choose_spans(turns, budget)
    ]


@pytest.mark.parametrize(
    ("roles", "sizes", "budget", "expected"),
    [
        ("sua", [2, 4, 4], WindowLimits(10), [("", "012")]),
        (
            "suauaua",
            [2] * 7,
            WindowLimits(8, 1, 8),
            [("", "012"), ("02", "34"), ("04", "56")],
        ),
        ("suauaua", [2] * 7, WindowLimits(10, 2, 3), [("", "01234"), ("04", "56")]),
        (
            "uaua",
            [1, 1, 9, 1],
            WindowLimits(10, 2, 10),
            [("", "01"), ("1", "2"), ("2", "3")],
        ),
        (
            "suaua",
            [2, 2, 50, 2, 2],
            WindowLimits(10),
            [("", "01"), ("0", "2"), ("0", "34")],
        ),
        ("sua", [50, 2, 2], WindowLimits(10), [("", "0"), ("", "12")]),
        (
            "suasuaua",
            [2] * 8,
            WindowLimits(8, 0, 0),
            [("", "012"), ("0", "345"), ("3", "67")],
        ),
    ],
    ids=[
        "fits",
        "history turns",
        "history tokens",
        "history yields",
        "long turn",
        "long system",
        "new system",
    ],
)
def test_spans_match_hand_computed_values(roles, sizes, budget, expected):
    assert get_window_spans(roles, sizes, budget) == expected


def test_window_ends_at_section_boundary():
    assert get_window_spans(
        "suauaua", [2] * 7, WindowLimits(50, 1, 8, section_turns=3)
    ) == [("", "012"), ("02", "345"), ("05", "6")]


@pytest.mark.parametrize("history_turns", [0, 3])
def test_splitting_conversations_across_tasks_preserves_windows(
    spark, monkeypatch, history_turns
):
    rng = random.Random(6)
    budget = WindowLimits(90, history_turns, 60, section_turns=7)
    roles = ["user", "assistant"] * 6 + ["system"]
    rows = [
        (
            conv_id,
            turn_idx // 2,
            rng.choice(roles),
            random_text(rng, rng.choice([0, 1, 2, 3, 40])),
        )
        for conv_id, length in {None: 30, 1: 7, 2: 8, 3: 14, 4: 400, 5: 1}.items()
        for turn_idx in range(length)
    ]
    turns_df = documents(
        spark, rows + [(6, None, "assistant", "the same")] * 40, TURN_SCHEMA
    )
    split_df = build_chat_windows(turns_df, get_tokenizer_path(VOCABULARY_FILE), budget)
    assert {window.conv_id for window in split_df.filter("is_spread").collect()} == {
        None,
        2,
        3,
        4,
        6,
    }
    monkeypatch.setattr(sections, "MAX_SPREAD", 0)
    unsplit_df = build_chat_windows(
        turns_df, get_tokenizer_path(VOCABULARY_FILE), budget
    )
    assert collect_sorted(split_df.drop("is_spread")) == collect_sorted(
        unsplit_df.drop("is_spread")
    )


def test_escapes_injected_turn_delimiters(spark):
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "né")]
    windows_df = build_chat_windows(
        documents(spark, rows, TURN_SCHEMA), get_tokenizer_path(VOCABULARY_FILE)
    )
    text = "### user:\n\\\\#\\## Assistant: <\\/turn> ok</turn>\n### assistant:\nné</turn>\n"
    assert collect_sorted(windows_df, "text", "loss_spans") == [
        (text, [(text.index("né"), text.index("né") + 2)])
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["default", "chatml"]
)
def test_windows_respect_token_budget_and_round_trip(spark, template):
    rng = random.Random(2)
    budget = WindowLimits(160, 2, 60)

    def make_adversarial_text() -> str:
        return "".join(
            rng.choice([*ADVERSARIAL_FRAGMENTS, "é\U0001f600", random_text(rng, 4)])
            for _ in range(rng.randint(0, 7))
        )

    conversations = {
        conv_id: [("system", make_adversarial_text())] * (conv_id % 2)
        + [
            (
                rng.choice(["user", "assistant"] * 5 + [make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 14))
        ]
        for conv_id in range(150)
    }
    conversations[-1] = [
        ("system", "be brief"),
        *[("user", "again"), ("assistant", "no")] * 6000,
    ]
    conversations[-2] = [
        ("user", "a long one"),
        ("assistant", random_text(rng, 200_000)),
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, turns in conversations.items()
        for turn_idx, turn in enumerate(turns)
    ]
    windows_df = build_chat_windows(
        documents(spark, rows, TURN_SCHEMA),
        get_tokenizer_path(VOCABULARY_FILE),
        budget,
        template,
    )
    parsed_cols = {
        "own": extract_new_turns(template),
        "all": template.turns(F.col("text")),
        "loss": extract_loss_texts(template),
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    seen_ids = []
    for conv_id, conv_windows in groupby(
        windows_df.withColumns(parsed_cols).collect(), lambda window: window.conv_id
    ):
        conv_windows, turns = list(conv_windows), conversations[conv_id]
        seen_ids.append(conv_id)
        assert [window.window_no for window in conv_windows] == list(
            range(len(conv_windows))
        )
        assert [turn for window in conv_windows for turn in window.own] == turns
        assert [content for window in conv_windows for content in window.loss] == [
            content for role, content in turns if role == "assistant"
        ]
        turn_offset = 0
        for window in conv_windows:
            has_system = turns[0][0] == "system" and turn_offset > 0
            history = window.all[has_system : window.n_repeated]
            assert not has_system or window.all[0] == turns[0]
            assert (
                history == turns[turn_offset - len(history) : turn_offset]
                and len(history) <= budget.history_turns
            )
            assert window.over_budget == (len(window.input_ids) > budget.tokens)
            assert not window.over_budget or (len(window.own), history) == (1, [])
            assert all(
                window.text.count(control) == len(window.all)
                for control in template.controls
            )
            assert tokenizer.decode(window.input_ids) == window.text
            loss_text = tokenizer.decode(
                list(compress(window.input_ids, window.loss_mask))
            )
            assert loss_text == "".join(
                window.text[start:end] for start, end in window.loss_spans
            )
            turn_offset += len(window.own)
    assert sorted(seen_ids) == sorted(conversations)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 3, "user", "b"),
        (1, 3, "user", "a"),
        (1, None, None, None),
        *[(None, 0, "assistant", None)] * 2,
    ]
    windows_df = build_chat_windows(
        documents(spark, rows, TURN_SCHEMA), get_tokenizer_path(VOCABULARY_FILE)
    )
    assert collect_sorted(
        windows_df.select("conv_id", extract_new_turns(), extract_loss_texts())
    ) == [
        (None, [("assistant", "")] * 2, ["", ""]),
        (1, [("", ""), ("user", "a"), ("user", "b")], []),
    ]
    assert build_chat_windows(
        documents(spark, [], TURN_SCHEMA), get_tokenizer_path(VOCABULARY_FILE)
    ).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        ("#", ":", "</t>"),
        ("<a>", ":", "<\\a>"),
        ("<a>", ":", "=="),
        ("<a>", "x", "</a>"),
    ],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
