"""Salted joins for skewed keys, such as the root of a giant connected component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.session import create_small_df

# Caps both the number of salts per key and the number of salted keys. A key excluded by this cap holds at most
# about 1 / NUM_SALTS of the rows.
NUM_SALTS = 1024

# Hot keys are detected from a 1-in-N sample. Sampling affects how evenly rows are distributed, but never the result.
_SAMPLE_ONE_IN = 16
_SAMPLES_PER_SALT = 8


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute an inner or left ``rows.join(table, key)``, salting hot keys to spread their rows across tasks.

    ``table`` should have few rows per key. Only its hot-key rows are replicated and each side is shuffled once, so this
    costs little more than a plain join. ``rows`` is scanned eagerly to detect hot keys, and again for the join. The
    salt is a hash of the whole row, so it is deterministic across task retries, but identical rows share a salt.
    """
    row_hash = F.xxhash64(*rows.columns)
    sample_by_key = rows.filter(F.pmod(row_hash, F.lit(_SAMPLE_ONE_IN)) == 0).groupBy(
        F.struct(*key).alias("hub")
    )
    salt_counts = sample_by_key.agg(
        F.expr(f"least(count(*) DIV {_SAMPLES_PER_SALT}, {NUM_SALTS}) AS salts")
    ).filter("salts > 1")
    top_keys = (
        salt_counts.orderBy(F.desc("salts"), "hub")
        .limit(NUM_SALTS)
        .select("hub.*", "salts")
    )
    hot_keys = create_small_df(
        rows.sparkSession, top_keys.collect(), ", ".join(map(" ".join, top_keys.dtypes))
    )
    hot_keys = F.broadcast(hot_keys.select(F.struct(*key).alias("hub"), "salts"))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, F.struct(*key) == F.col("hub"), "left").fillna(
            1, "salts"
        )

    salted = with_salt_count(rows).select(
        *rows.columns, F.pmod(row_hash, "salts").alias("salt")
    )
    replicated = with_salt_count(table).select(
        *table.columns, F.expr("explode(sequence(0L, salts - 1)) AS salt")
    )
    # Repartition so that Spark cannot reuse an existing partitioning on the unsalted key.
    joined = salted.repartition(*key, "salt").join(replicated, [*key, "salt"], how)
    return joined.select(
        *rows.columns, *(column for column in table.columns if column not in key)
    )
