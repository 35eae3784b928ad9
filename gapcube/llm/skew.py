"""Skew-resistant joins and row numbering that stay distributed when a hot key dominates a table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcube.scratch import materialize

# Each salt takes one bit of a 64-bit mask.
NUM_SALTS = 64


def salt(source: Column | str) -> Column:
    """Return a ``salt`` column that spreads a key's rows across buckets by hashing ``source``."""
    return F.pmod(F.xxhash64(source), F.lit(NUM_SALTS)).cast("int").alias("salt")


def collect_salt_mask() -> Column:
    """Aggregate a group's ``salt`` values into a bitmask named ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def join_salted(salted_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join rows with a ``salt`` to a lookup table with one row per key and its ``salts``. The join is null-safe.

    Each lookup row is replicated only for the salts its key uses, so rare keys add no overhead. The join key is
    a single struct column, which stops Spark from reusing a partitioning by the unsalted key.
    """
    used_salts = F.filter(
        F.lit(list(range(NUM_SALTS))), lambda bit: F.bit_get("salts", bit) == 1
    )
    join_key = F.struct(key, "salt")
    replicated = (
        lookup_df.withColumn("salt", F.explode(used_salts))
        .withColumn("slot", join_key)
        .drop(key, "salt", "salts")
    )
    return (
        salted_df.withColumn("slot", join_key)
        .join(replicated, "slot")
        .drop("slot", "salt")
    )


def with_position(df: DataFrame, order: Column) -> DataFrame:
    """Add a 0-based global ``position``. Range partitions are numbered separately; only their counts go to one task."""
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("base"))
    )
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, (F.col("base") + local_index).alias("position")
    )
