"""Streaming queries. Each runs a job on a working copy until the backlog is processed, then reads its output table."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.scratch import scratch_path
from gapcube.sources.tables import TableFolder
from gapcube.sources.warehouse import Warehouse
from gapcube.streaming.arrivals import CitizenshipCoverage, DumpIngest, ProjectMetrics
from gapcube.streaming.feed import (
    CurrentPeople,
    HourlyEdits,
    LiveMetrics,
    NewProjectAlerts,
)
from gapcube.streaming.job import StreamJob


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest parser output as it arrives and return the person and bridge row counts per folder and gender."""
    return _run_stream_job(spark, data_dir, DumpIngest, "file_line")


def stream_project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update gender counts per fill and project as sitelinks arrive."""
    return _run_stream_job(spark, data_dir, ProjectMetrics, "human_sitelink")


def stream_citizenship_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people with one or multiple citizenships from independent person and citizenship streams."""
    return _run_stream_job(
        spark, data_dir, CitizenshipCoverage, "human", "human_country"
    )


def stream_current_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each person in the change feed."""
    return _run_stream_job(spark, data_dir, CurrentPeople, "human_change")


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's gender counts, both as published and with the change feed applied."""
    return _run_stream_job(spark, data_dir, LiveMetrics, "human_change")


def stream_hourly_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edit activity per hour and gender, including the number of late-arriving revisions."""
    return _run_stream_job(spark, data_dir, HourlyEdits, "human_change")


def stream_new_project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per project code that appears in the change feed but not in the project table."""
    return _run_stream_job(spark, data_dir, NewProjectAlerts, "human_change")


def _run_stream_job(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob], *input_tables: str
) -> DataFrame:
    source = TableFolder(spark, data_dir)
    backlog = sum(source.read(name).count() for name in input_tables)
    job = job_class(
        Warehouse.working_copy(source),
        scratch_path(spark, "checkpoint"),
        backlog=backlog,
    )
    job.start(*map(source.stream, input_tables)).awaitTermination()
    return job.result()
