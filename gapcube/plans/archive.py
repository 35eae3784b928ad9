"""Archiving published snapshots, so that their profiles can be restored after retention has purged them.

Each fact is stored once per interval of consecutive snapshots, so the archive is about the size of one snapshot.
Orphaned bridge rows and inherited-only occupations are not archived and cannot be restored from it.
"""

from collections.abc import Collection
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from gapcube.fills import Fill, Fills
from gapcube.model import PROPERTIES, Property
from gapcube.operators.history import build_fact_intervals, restore_profiles
from gapcube.schemas import SCHEMAS
from gapcube.session import create_small_df
from gapcube.sources.tables import Tables

# The loaded article count is not a knowledge base property, but populations and coverage depend on it.
ARCHIVED_PROPERTIES = (
    *PROPERTIES,
    Property(-1, "sitelink_count", "sitelink_count", "int"),
)


def write_archive(tables: Tables, folder: str) -> None:
    """Write ``facts`` and ``series`` to a new folder. ``series`` is written last and marks the archive as complete."""
    series = tables.series()
    build_fact_intervals(tables, series, ARCHIVED_PROPERTIES).write.parquet(
        f"{folder}/facts"
    )
    create_small_df(
        tables.spark, list(map(astuple, series)), SCHEMAS["fills"].ddl
    ).write.parquet(f"{folder}/series")


def restore_from_archive(
    spark: SparkSession, folder: str, fill_ids: Collection[int]
) -> DataFrame:
    """Restore the profiles of the given fills using only the archive. Fills that were not archived are skipped."""
    series = list(
        Fills(Fill(*row) for row in spark.read.parquet(f"{folder}/series").collect())
    )
    requested_fills = [fill for fill in series if fill.fill_id in fill_ids]
    return restore_profiles(
        spark.read.parquet(f"{folder}/facts"),
        series,
        requested_fills,
        ARCHIVED_PROPERTIES,
    )
