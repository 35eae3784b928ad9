"""Index the turns of very long conversations without shuffling a whole conversation into a single task.

Operators that process turns in order can then split such a conversation into sections, one per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcube.scratch import materialize, release

SECTION_TURNS = 4096

# Maximum number of conversations to split, longest first. Any other holds less than 1 / MAX_SPREAD of all turns.
MAX_SPREAD = 4096


def long_conversation_filter(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> Column | None:
    """Return a null-safe ``conv_id`` predicate for conversations long enough to split, or None if there are none."""
    turn_counts = (
        turns.groupBy("conv_id").count().filter(F.col("count") > section_turns)
    )
    long_ids = {
        row.conv_id
        for row in turn_counts.orderBy(F.desc("count"), "conv_id")
        .limit(MAX_SPREAD)
        .collect()
    }
    return (
        F.when(F.isnull("conv_id"), None in long_ids).otherwise(
            F.col("conv_id").isin(long_ids - {None})
        )
        if long_ids
        else None
    )


def with_turn_index_by_range(turns: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, each row's 0-based index in its conversation, from per-partition row numbers and offsets."""
    # The tie-breaker lets a range boundary fall between identical rows. Materializing keeps it stable on task retries.
    with_tiebreaker = materialize(
        turns.withColumn("tie", F.monotonically_increasing_id())
    )
    by_range = with_tiebreaker.repartitionByRange("conv_id", *order, "tie")
    partitioned = materialize(by_range.withColumn("range", F.spark_partition_id()))
    release(with_tiebreaker)
    join_key = F.struct("conv_id", "range")
    preceding_rows = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("conv_id", "range")
        .count()
        .select(join_key.alias("part"), preceding_rows.alias("base"))
    )
    turn_index = (
        F.col("base")
        + F.row_number().over(Window.partitionBy("part").orderBy(*order, "tie"))
        - 1
    )
    with_offsets = partitioned.withColumn("part", join_key).join(offsets, "part")
    indexed = materialize(
        with_offsets.select(*turns.columns, turn_index.alias("place"))
    )
    release(partitioned)
    return indexed


def with_turn_index(
    turns: DataFrame, *order: str, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Add ``place`` like :func:`with_turn_index_by_range`, using a single shuffle for all but the long conversations."""
    turn_index = (
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long")
        - 1
    )
    if (is_long := long_conversation_filter(turns, section_turns)) is None:
        return turns.withColumn("place", turn_index)
    return (
        turns.filter(~is_long)
        .withColumn("place", turn_index)
        .unionByName(with_turn_index_by_range(turns.filter(is_long), *order))
    )
