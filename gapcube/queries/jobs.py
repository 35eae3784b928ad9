"""Queries that run each warehouse job on a working copy of the tables and read back the stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.fills import ids_of
from gapcube.model import CITIZENSHIP, OCCUPATION
from gapcube.operators.claims import people_from_claims
from gapcube.operators.lookups import with_display_columns, read_stored_metrics
from gapcube.operators.people import get_bridge_tables, build_profiles, with_row_counts
from gapcube.operators.snapshots import describe_fills, count_rows_per_fill, with_totals
from gapcube.plans import ingest, metrics, scheduled
from gapcube.plans.delivery import deliver_fill
from gapcube.plans.occupations import add_superclasses
from gapcube.plans.recent_changes import merge_recent_changes
from gapcube.plans.retention import (
    RETENTION_DAYS,
    purge_old_fills,
    reclaim_space,
    rows_on_disk,
)
from gapcube.reports.audits import count_stored_rows
from gapcube.schemas import PEOPLE_TABLES
from gapcube.scratch import materialize
from gapcube.session import create_small_df
from gapcube.settings import Settings
from gapcube.sources.jdbc import Database
from gapcube.sources.landing import TableLanding
from gapcube.sources.lists import PEOPLE_COLUMNS, PEOPLE_LIST
from gapcube.sources.tables import TableFolder, Tables
from gapcube.sources.warehouse import Warehouse

# The run date is fixed so that results are reproducible.
RUN_DATE = date(2024, 5, 12)

PERSON_COLUMNS = ["qid", "gender", "year_of_birth", "year_of_death", "sitelink_count"]
COUNT_COLUMNS = [
    "population_id",
    "properties",
    "gender",
    "sitelink",
    "country",
    "year_of_birth",
    "total",
]


def frontfill_next_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job: load, aggregate and publish the next dump, then purge old fills. Return its counts."""
    source, warehouse = _create_working_copy(spark, data_dir)
    fill = scheduled.run(warehouse, TableLanding(source), Settings(), as_of=RUN_DATE)
    fill_tables = warehouse.at([fill.fill_id] if fill else [])
    return (
        fill_tables.read("metric")
        .join(fill_tables.read("fills"), "fill_id")
        .select("dump_date", *COUNT_COLUMNS)
    )


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six 2024-04-29 files into a ``building`` fill and return the per-file load report."""
    source, warehouse = _create_working_copy(spark, data_dir)
    fill = ingest.ingest(warehouse, TableLanding(source), date(2024, 4, 29))
    return (
        warehouse.at([fill.fill_id])
        .read("load_report")
        .select(*ingest.FileLoadReport._fields)
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loading the latest folder and return the fill's people, flagging those already stored."""
    source, warehouse = _create_working_copy(spark, data_dir)
    fill = ingest.resume(warehouse, TableLanding(source))
    fill_tables = warehouse.at([fill.fill_id])
    existing_df = (
        source.at([fill.fill_id])
        .read("human")
        .selectExpr("qid", "fill_id", "true AS was_stored")
    )
    return (
        with_row_counts(fill_tables.read("human"), get_bridge_tables(fill_tables))
        .filter("is_person")
        .join(existing_df, ["qid", "fill_id"], "left")
        .selectExpr(
            *PERSON_COLUMNS,
            "was_stored IS NOT NULL AS was_stored",
            "country_rows",
            "occupation_rows",
            "sitelink_rows",
        )
    )


def supersede_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2024-04-22 as a new fill that supersedes the old one. Return each fill's state and row counts."""
    source, warehouse = _create_working_copy(spark, data_dir)
    scheduled.reload_date(
        warehouse, TableLanding(source), Settings(overwrite=True), date(2024, 4, 22)
    )
    people_counts_df, *bridge_count_dfs = _table_row_counts(warehouse)
    known_gender_counts_df = count_rows_per_fill(
        warehouse.read("human").filter("gender IS NOT NULL"), "with_gender"
    )
    fills_df = describe_fills(warehouse.read("fills")).select(
        "fill_id", "dump_date", "fill_state"
    )
    return with_totals(
        fills_df, [people_counts_df, known_gender_counts_df, *bridge_count_dfs]
    )


def generate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot's 14 standard metrics with their coverage and lookup tables. Return the counts."""
    _, warehouse = _create_working_copy(spark, data_dir)
    fill = metrics.generate(warehouse)
    return (
        warehouse.at([fill.fill_id])
        .read("metric")
        .select("fill_id", *COUNT_COLUMNS, "properties_id", "aggregations_id")
    )


def publish_metrics_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot's results to an embedded database and read the counts back as a client would."""
    _, warehouse = _create_working_copy(spark, data_dir)
    database = Database.embedded(spark)
    deliver_fill(warehouse, database, metrics.generate(warehouse).fill_id)
    cells_df = database.read(spark, "cell", "aggregations_id").selectExpr(
        "aggregations_id",
        "properties",
        "from_json(aggregations, 'array<string>') AS aggregations",
    )
    counts_df = database.read(spark, "metric", "aggregations_id").join(
        cells_df, "aggregations_id"
    )
    return counts_df.select(
        "fill_id", "population_id", "properties", "bias_value", "aggregations", "total"
    )


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics for all published fills, then read the counts by citizenship without recomputing them."""
    _, warehouse = _create_working_copy(spark, data_dir)
    metrics.store_metrics(warehouse, ids_of(warehouse.fills().published()))
    display_df = with_display_columns(
        read_stored_metrics(warehouse.published(), [CITIZENSHIP]),
        warehouse.read("fills"),
    )
    return display_df.select(
        "fill_id", "snapshot_date", "population_name", "bias_value", "country", "total"
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics for all fills that contain people, then count the rows added by each grouping."""
    source, warehouse = _create_working_copy(spark, data_dir)
    fill_ids = source.populated_fill_ids()
    metrics.store_metrics(warehouse, fill_ids)
    return count_stored_rows(warehouse, fill_ids)


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the five oldest fills past the 90-day retention period. Return each fill's remaining row counts."""
    source, warehouse = _create_working_copy(spark, data_dir)
    # Physically copy only the fills that the purge can modify; the rest are read in place.
    warehouse.copy_fills(
        source, PEOPLE_TABLES, ids_of(source.fills().expired(RUN_DATE, RETENTION_DAYS))
    )
    purged_ids = ids_of(purge_old_fills(warehouse, RUN_DATE))
    fills_df = describe_fills(warehouse.read("fills")).withColumn(
        "purged_now", F.col("fill_id").isin(purged_ids)
    )
    row_count_dfs = [
        *_table_row_counts(warehouse),
        count_rows_per_fill(warehouse.read("occupation_parent"), "edge_rows"),
    ]
    return with_totals(
        fills_df.select("fill_id", "purged_now", "deleted_date"), row_count_dfs
    )


def reclaim_purged_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the people tables, run one purge, and reclaim the disk space still used by purged fills.

    Return the number of rows freed and the number still on disk for each fill and table.
    """
    source, warehouse = _create_working_copy(spark, data_dir)
    warehouse.copy_fills(source, PEOPLE_TABLES, ids_of(source.fills()))
    initial_counts_df = materialize(
        rows_on_disk(warehouse).withColumnRenamed("stored_rows", "rows_before")
    )
    purge_old_fills(warehouse, RUN_DATE)
    reclaim_space(warehouse)
    join_keys = ["fill_id", "table_name"]
    rows = [
        (fill.fill_id, name, fill.is_purged)
        for fill in warehouse.fills()
        for name in PEOPLE_TABLES
    ]
    tables_df = create_small_df(
        spark, rows, "fill_id bigint, table_name string, is_purged boolean"
    )
    return with_totals(
        tables_df, [initial_counts_df, rows_on_disk(warehouse)], join_keys
    ).selectExpr(
        *join_keys,
        "is_purged",
        "rows_before - stored_rows AS rows_freed",
        "stored_rows AS rows_on_disk",
    )


def occupation_superclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parent occupations into ``human_occupation``; ``superclass`` is 1 (direct), 2 (inherited) or 3 (both)."""
    _, warehouse = _create_working_copy(spark, data_dir)
    add_superclasses(warehouse)
    return warehouse.read("human_occupation")


def apply_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the latest snapshot as a new fill. Return its people with an ``origin`` column."""
    source, warehouse = _create_working_copy(spark, data_dir)
    merge_result = merge_recent_changes(warehouse, source.read("human_change"))
    fill_id = merge_result.fill.fill_id
    existing_df = (
        warehouse.at([merge_result.base.fill_id])
        .read("human")
        .selectExpr("qid", "true AS was_held")
    )
    changed_df = merge_result.revisions.join(existing_df, "qid", "left").selectExpr(
        "qid",
        f"{fill_id}L AS fill_id",
        "IF(was_held, 'replaced', 'inserted') AS origin",
    )
    return (
        build_profiles(warehouse.at([fill_id]))
        .join(changed_df, ["qid", "fill_id"], "left")
        .selectExpr(
            *PERSON_COLUMNS,
            "countries",
            "occupations",
            "sitelinks",
            "coalesce(origin, 'kept') AS origin",
        )
    )


def load_tsv_into_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained people TSV into a new table, once per published fill."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = TableLanding(source).lines(PEOPLE_LIST)
    ingest.load_list(
        warehouse, lines_df, "human", PEOPLE_COLUMNS, ids_of(source.fills().published())
    )
    return warehouse.read("human").select("fill_id", *PEOPLE_COLUMNS)


def extract_people_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract people from raw claims and write them, with both bridge tables, as a new warehouse's first fill."""
    warehouse = Warehouse.scratch(spark)
    ingest.write_profiles(
        warehouse,
        people_from_claims(TableFolder(spark, data_dir).read("entity_claim")),
        fill_id=1,
    )
    profiles_df = build_profiles(warehouse, [CITIZENSHIP, OCCUPATION])
    return profiles_df.select(
        "qid", "gender", "year_of_birth", "year_of_death", "countries", "occupations"
    )


def _create_working_copy(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Warehouse]:
    source = TableFolder(spark, data_dir)
    return source, Warehouse.working_copy(source)


def _table_row_counts(tables: Tables) -> list[DataFrame]:
    return [
        count_rows_per_fill(tables.read(name), f"{name.removeprefix('human_')}_rows")
        for name in PEOPLE_TABLES
    ]
