"""Queries that read, list, validate and compare snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gapcube.fills import COMPACT_DATE, ids_of
from gapcube.operators.history import (
    find_changed_people,
    build_fact_intervals,
    project_churn,
)
from gapcube.operators.people import build_profiles
from gapcube.operators.projects import report_unknown_codes
from gapcube.operators.snapshots import (
    describe_fills,
    read_at_dates,
    count_rows_per_fill,
    with_totals,
)
from gapcube.plans.archive import restore_from_archive, write_archive
from gapcube.plans.reconciliation import reconcile_feed
from gapcube.plans.retention import purge_old_fills
from gapcube.queries.jobs import RUN_DATE
from gapcube.reports.audits import compute_cardinalities, audit_integrity, release_check
from gapcube.scratch import scratch_path, write_table
from gapcube.sources.landing import TableLanding
from gapcube.sources.tables import TableFolder
from gapcube.sources.warehouse import Warehouse


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest published snapshot as one record per person, with all five dimensions."""
    return build_profiles(TableFolder(spark, data_dir).latest()).select(
        "fill_id",
        "qid",
        "gender",
        "sitelinks",
        "countries",
        "occupations",
        "year_of_birth",
        "year_of_death",
        "sitelink_count",
    )


def read_snapshot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read people from the valid snapshots for four exact dates and from the latest snapshot."""
    date_strings = ("20231106", "20240506", "20231002", "20240101")
    requested_dates = {
        day: datetime.strptime(day, COMPACT_DATE).date() for day in date_strings
    } | {"latest": None}
    return read_at_dates(TableFolder(spark, data_dir), "human", requested_dates)


def present_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot version with its formatted date, type, state, failed stages and person count."""
    tables = TableFolder(spark, data_dir)
    fills = describe_fills(tables.read("fills")).drop("dump_date", "deleted_date")
    return with_totals(fills, [count_rows_per_fill(tables.read("human"), "people")])


def unknown_project_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's project codes that are missing from the project table, so new projects can be added."""
    tables = TableFolder(spark, data_dir)
    return report_unknown_codes(
        tables.read("human_sitelink"), tables.read("human"), tables.read("wiki_project")
    )


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, sitelink count mismatches, missing genders and invalid years per fill."""
    return audit_integrity(TableFolder(spark, data_dir))


def dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's dimension cardinalities, which bound its project and citizenship cells per gender."""
    return compute_cardinalities(TableFolder(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people added, removed or changed between consecutive published snapshots."""
    tables = TableFolder(spark, data_dir)
    return find_changed_people(tables, tables.series())


def sitelink_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down churn between snapshots into people, articles and gender corrections, per project and gender."""
    tables = TableFolder(spark, data_dir)
    return project_churn(tables, tables.series())


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of validity intervals per fact, from which every published snapshot can be rebuilt."""
    tables = TableFolder(spark, data_dir)
    return write_table(
        build_fact_intervals(tables, tables.series()),
        scratch_path(spark, "person_history"),
    )


def restore_expired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a working copy, purge all its expired fills, and restore the published ones using only the archive."""
    warehouse = Warehouse.working_copy(TableFolder(spark, data_dir))
    archive_path = scratch_path(spark, "archive")
    write_archive(warehouse, archive_path)
    purged_fills = purge_old_fills(
        warehouse, RUN_DATE, max_fills=len(ids_of(warehouse.fills()))
    )
    return restore_from_archive(spark, archive_path, ids_of(purged_fills))


def feed_dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that the feed or the next dump changes in the latest snapshot, and whether both agree."""
    tables = TableFolder(spark, data_dir)
    scratch_dir = scratch_path(spark, "reconciliation")
    return reconcile_feed(
        tables, tables.read("human_change"), TableLanding(tables), scratch_dir
    ).differences


def snapshot_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each unpurged fill's row count and gender distribution against the previous published snapshot."""
    return release_check(TableFolder(spark, data_dir))
