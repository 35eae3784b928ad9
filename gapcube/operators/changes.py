"""Operators on the recent-changes feed, where each row is a full snapshot of a person after an edit.

They support both batch and streaming DataFrames. Records can arrive late, out of order or duplicated,
so results depend only on edit order, never on arrival order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.functions.collections import sorted_distinct
from gapcube.model import BRIDGED_PROPERTIES


def filter_edited_since(changes: DataFrame, day: date) -> DataFrame:
    """Return revisions made at or after 00:00 UTC on ``day``, regardless of the session time zone."""
    return changes.filter(f"edited_at >= TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def filter_edited_before(changes: DataFrame, day: date) -> DataFrame:
    """Return revisions made before 00:00 UTC on ``day``."""
    return changes.filter(f"edited_at < TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def revisions_to_profiles(changes: DataFrame) -> DataFrame:
    """Convert revisions to the profile schema, with sorted, deduplicated arrays and a matching ``sitelink_count``."""
    cleaned = changes.withColumns(
        {
            prop.list_column: sorted_distinct(prop.list_column)
            for prop in BRIDGED_PROPERTIES
        }
    )
    return cleaned.withColumn("sitelink_count", F.size("sitelinks"))


def get_latest_revisions(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each person's latest revision by ``edited_at``, breaking ties by highest ``revision_id``.

    Uses a single aggregation, so hot keys are reduced before the shuffle and a streaming query keeps
    one state row per person. Columns named in ``aggregates`` are computed by those expressions instead.
    """
    value_cols = [
        column
        for column in changes.columns
        if column not in ("qid", "edited_at", "revision_id", *aggregates)
    ]
    latest = F.max(F.struct("edited_at", "revision_id", *value_cols))
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        changes.groupBy("qid")
        .agg(latest.alias("newest"), *extra_aggs)
        .select("qid", "newest.*", *aggregates)
    )
