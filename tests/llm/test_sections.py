"""Tests for assigning turn indexes in both short and long conversations."""

from pyspark.sql import functions as F

from gapcube.llm.sections import long_conversation_filter, with_turn_index
from gapcube.session import create_small_df
from tests.llm.corpus import sort_rows
from tests.support import collect_sorted


def test_turn_index_is_contiguous_across_range_partitions(spark):
    conversations = {
        None: [None, *range(50)],
        1: [7] * 300,
        2: list(range(0, 900, 3)),
        3: [4, 5],
        4: [None],
    }
    rows = [
        (conv_id, turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns = create_small_df(spark, rows, "conv_id long, turn long").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_sorted(with_turn_index(turns, "turn", section_turns=2))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sort_rows(
        (conv_id, turn, i)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    )


def test_filter_matches_only_conversations_longer_than_one_section(spark):
    turns = spark.range(9).select(F.when(F.col("id") < 4, 1).alias("conv_id"))
    assert long_conversation_filter(turns, 5) is None
    assert (
        collect_sorted(turns.filter(long_conversation_filter(turns, 4)))
        == [(None,)] * 5
    )
    assert (
        collect_sorted(turns.filter(~long_conversation_filter(turns, 4))) == [(1,)] * 4
    )
