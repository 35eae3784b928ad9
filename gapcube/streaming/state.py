"""Stateful operators for update-mode streams, implemented as built-in aggregations with keyed state.

Hot keys are partially aggregated before the shuffle, no Python runs on executors, and a batch accesses state only for
its own keys. Each operator emits the batch's changes, so a downstream aggregation can sum them into running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.schemas import TableSchema


def batch_timestamp() -> Column:
    """Return the batch timestamp, which is constant within a batch, stable on replay and strictly increasing."""
    return F.unix_micros(F.current_timestamp())


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    grouped = df.withColumn("stamp", batch_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(F.expr("min(stamp) = max(stamp) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def upsert_changelog(df: DataFrame, key: str) -> DataFrame:
    """When a key's maximum row changes, emit the new row (``sign`` 1) and retract the previous one, if any (-1).

    Rows are compared by their non-key columns in order, with nulls lowest. An aggregate cannot access its value from
    before the batch, so this counts the batches that update each key and keeps the maximum as of both the last odd and
    the last even batch. Those two are always the current and previous rows, so state size per key is constant.
    """
    value_struct = F.struct(*(column for column in df.columns if column != key))
    max_df = df.groupBy(key).agg(F.max(value_struct).alias("held"))
    counted_df = max_df.groupBy(key).agg(
        F.max("held").alias("held"), F.count("*").alias("batches")
    )
    parity_df = counted_df.groupBy(key).agg(
        F.expr("max(IF(batches % 2 = 1, held, NULL)) AS odd"),
        F.expr("max(IF(batches % 2 = 0, held, NULL)) AS even"),
    )
    stack_expr = "stack(2, 1L, greatest(odd, even), -1L, IF(even IS NULL, NULL, least(odd, even))) AS (sign, held)"
    changelog_df = parity_df.filter("NOT odd <=> even").selectExpr(key, stack_expr)
    return changelog_df.filter("held IS NOT NULL").select(key, "held.*", "sign")


def running_totals(deltas_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Compute running sums of the schema's non-key columns, emitting the keys updated in each batch."""
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in schema.columns
        if name not in schema.key
    )
    return deltas_df.groupBy(*schema.key).agg(*sum_exprs)
