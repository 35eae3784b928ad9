"""Tests for the conversation prefix trie. The chat turns are synthetic test data."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gapcube.llm import sections
from gapcube.llm.prefix_trie import build_prefix_trie
from gapcube.session import create_small_df
from tests.llm.corpus import TURN_SCHEMA, documents, sort_rows
from tests.support import collect_sorted


def digest(*ids: int) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids = children.pop((), [])
        child_stats = [
            visit(child_ids, depth + 1, min(conv_ids), turn[1])
            for (turn,), child_ids in children.items()
        ]
        leaves = sum(n for n, _ in child_stats) or 1
        saved = (len(conv_ids) - 1) * len(text) + sum(n for _, n in child_stats)
        rows.append(
            (
                min(conv_ids),
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaves,
                saved,
                digest(*terminal_ids),
            )
        )
        return leaves, saved

    visit(list(conversations), 0, None, "")
    return sort_rows(rows)


def test_small_trie_matches_hand_computed_rows(spark):
    hello = ("user", "héllo")
    answer = ("assistant", "hi")
    conversations = {
        10: [hello, answer],
        9: [hello, answer],
        3: [hello],
        4: [hello, ("user", "hi")],
        5: [answer],
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = create_small_df(spark, [(7,), (7,), (3,), (None,)], "conv_id long")
    assert collect_sorted(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA), conv_ids_df)
    ) == [
        (3, 0, None, 6, 2, 3, 17, digest(7)),
        (3, 1, 3, 4, 2, 2, 17, digest(3)),
        (4, 2, 3, 1, 0, 1, 0, digest(4)),
        (5, 1, 3, 1, 0, 1, 0, digest(5)),
        (9, 2, 3, 2, 0, 1, 2, digest(9, 10)),
    ]


def test_high_fanout_trie_with_skew_matches_reference(spark):
    rng = random.Random(5)
    pool = [
        ("user", "a"),
        ("user", "bc"),
        ("use", "ra"),
        ("", ""),
        ("assistant", "\U0001f600"),
        ("1:", "a"),
    ]
    conversations = {
        conv_id: rng.choices(pool, k=rng.randint(1, 7)) for conv_id in range(-500, 1500)
    }
    # Add duplicates whose IDs span many chunks of one node's terminal ID list, and two very long
    # conversations that diverge only at the end.
    conversations |= {conv_id: pool[:3] for conv_id in range(2000, 400_000, 300)}
    conversations |= {
        -900: [("user", "x" * 200_000), *pool * 50],
        -901: [("user", "x" * 200_000), *pool * 50, pool[0]],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert collect_sorted(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA))
    ) == reference_trie(conversations)


@pytest.mark.parametrize("max_spread", [20, 1000], ids=["some spread", "all spread"])
def test_splitting_conversations_into_sections_preserves_trie(
    spark, monkeypatch, max_spread
):
    monkeypatch.setattr(sections, "MAX_SPREAD", max_spread)
    rng = random.Random(8)
    pool = [("user", "a"), ("assistant", "bcd"), ("", "")]
    conversations = {0: rng.choices(pool, k=30), 1: []}
    # Each conversation branches off an earlier one at a random depth, or is a prefix of it.
    for conv_id in rng.sample(range(2, 200), 80):
        base_turns = rng.choice(
            [turns for turns in conversations.values() if len(turns) > 9]
        )
        conversations[conv_id] = base_turns[
            : rng.randint(0, len(base_turns))
        ] + rng.choices(pool, k=rng.choice([0, 1, 12]))
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conversations[-1], rows = [pool[1]] * 12, rows + [(-1, None, *pool[1])] * 12
    conv_ids_df = create_small_df(
        spark, [(conv_id,) for conv_id in conversations] * 5, "conv_id long"
    )
    assert collect_sorted(
        build_prefix_trie(
            documents(spark, rows, TURN_SCHEMA), conv_ids_df, section_turns=3
        )
    ) == reference_trie(conversations)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "b"),
        (2, 1, "user", "b"),
    ]
    rows += [(None, 0, "user", "ignored")]
    expected = {
        1: [("", ""), ("user", "b")],
        2: [("", ""), ("user", "b"), ("user", "b")],
    }
    assert collect_sorted(
        build_prefix_trie(documents(spark, rows, TURN_SCHEMA))
    ) == reference_trie(expected)
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    trie = build_prefix_trie(
        documents(spark, tied_rows, TURN_SCHEMA), size=F.col("size")
    )
    assert collect_sorted(trie, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 14),
        (1, 2, 14),
        (2, 2, 7),
    ]


def test_empty_input_produces_empty_trie(spark):
    assert build_prefix_trie(documents(spark, [], TURN_SCHEMA)).isEmpty()
