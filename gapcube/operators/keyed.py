"""Deduplication and merge operators for tables with one row per key.

Rows are selected by aggregation rather than a window function, so duplicates of a hot key are reduced
map-side instead of all being shuffled to one partition.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Tied rows must be identical.

    If given, ``copies`` names an extra column containing the number of input rows for the key.
    """
    return _select_per_key("min_by", df, key_columns, order_by, copies)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows must be identical."""
    return _select_per_key("max_by", df, key_columns, order_by, None)


def _select_per_key(
    agg_function: str,
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    copies: str | None,
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so numeric rows can use hash aggregation
    # and Catalyst can still prune unused columns.
    order_expr = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    agg_exprs = [
        f"{agg_function}({column}, {order_expr}) AS {column}"
        for column in df.columns
        if column not in key_columns
    ]
    if copies:
        agg_exprs.append(f"count(*) AS {copies}")
    return df.groupBy(*key_columns).agg(*map(F.expr, agg_exprs))


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``. Keys must be non-null."""
    return incoming_df.join(
        existing_df.select(*key_columns), list(key_columns), "left_anti"
    )


def overwrite_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows plus the existing rows for all other keys. Key matching is null-safe."""
    incoming_keys = incoming_df.select(F.struct(*key_columns).alias("taken"))
    retained_df = existing_df.join(
        incoming_keys, F.struct(*key_columns) == F.col("taken"), "left_anti"
    )
    return retained_df.unionByName(incoming_df.select(*existing_df.columns))


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` and return all rows. Keys must be unique on both sides.

    New keys take all their columns from ``incoming_df``. For existing keys, only ``update_columns`` are
    overwritten, even if the incoming value is null.
    """
    old_df = existing_df.withColumn("is_stored", F.lit(True))
    new_df = incoming_df.withColumn("is_incoming", F.lit(True))
    insert_only_columns = [
        column
        for column in existing_df.columns
        if column not in (*key_columns, *update_columns)
    ]
    joined = old_df.alias("old").join(new_df.alias("new"), list(key_columns), "full")
    return joined.selectExpr(
        *key_columns,
        *(
            f"IF(is_incoming, new.{column}, old.{column}) AS {column}"
            for column in update_columns
        ),
        *(
            f"IF(is_stored, old.{column}, new.{column}) AS {column}"
            for column in insert_only_columns
        ),
    )


def with_merge_outcome(
    after_df: DataFrame,
    before_df: DataFrame,
    key_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Add an ``outcome`` column to the merged rows: 'inserted', 'updated' or 'unchanged'."""
    values_expr = f"struct({', '.join(compare_columns)})"
    outcome_expr = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {values_expr} THEN 'unchanged' ELSE 'updated' END"
    previous_values = before_df.selectExpr(*key_columns, f"{values_expr} AS earlier")
    return after_df.join(previous_values, list(key_columns), "left").selectExpr(
        *after_df.columns, f"{outcome_expr} AS outcome"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
