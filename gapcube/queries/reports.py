"""Gender gap reports. Results without a ``fill_id`` column refer to the latest published snapshot."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.fills import ids_of
from gapcube.model import PROJECT
from gapcube.operators.cube import count_people
from gapcube.queries.metrics import ENCYCLOPEDIA_PROJECT_TYPE
from gapcube.reports import audits, gaps, projects, trends
from gapcube.sources.tables import TableFolder


def gender_gap_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank per project and gender, with labels."""
    return gaps.compute_gap_by_project(TableFolder(spark, data_dir).latest())


def gender_gap_by_country_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender distribution per country and birth decade, with French labels falling back to English."""
    return gaps.compute_gap_by_country_decade(
        TableFolder(spark, data_dir).latest(), languages=["fr", "en"]
    )


def top_occupations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten occupations per country and gender."""
    return gaps.get_top_occupations(TableFolder(spark, data_dir).latest(), places=10)


def sitelink_weighted_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's share of people and share of articles, per fill and country."""
    return gaps.compute_article_weighted_shares(TableFolder(spark, data_dir))


def occupation_adjusted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected gender counts per project, adjusting for occupation and birth century."""
    return gaps.compute_adjusted_gap(TableFolder(spark, data_dir).latest())


def project_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap in people covered by each pair of projects, per gender."""
    return projects.compute_overlap(TableFolder(spark, data_dir).latest())


def missing_article_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty people by sitelink count who are missing an article, per encyclopedia and gender."""
    return projects.build_worklists(
        TableFolder(spark, data_dir).latest(), ENCYCLOPEDIA_PROJECT_TYPE, places=20
    )


def suppression_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and people suppressed by the threshold, per gender and two-dimension grouping."""
    return audits.compute_suppression_loss(TableFolder(spark, data_dir))


def gender_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share per project and gender across consecutive published snapshots."""
    tables = TableFolder(spark, data_dir)
    series = tables.series()
    return trends.compute_share_trend(
        count_people(tables.at(ids_of(series)), PROJECT), series
    )


def metric_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published cells that were added, removed or changed between the two latest snapshots."""
    return trends.find_changed_cells(TableFolder(spark, data_dir))


def new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that appear in the latest snapshot and in no other published snapshot."""
    return trends.find_added_cells(TableFolder(spark, data_dir))


def gender_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each gender's share of a project differs significantly from its share of all articles."""
    return gaps.compute_share_intervals(TableFolder(spark, data_dir).latest())


def occupation_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupational dissimilarity index of each gender against all other genders, per country."""
    return gaps.compute_segregation_index(TableFolder(spark, data_dir).latest())


def first_article_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-gender rates of gaining a first article and losing the last one between published snapshots."""
    tables = TableFolder(spark, data_dir)
    return trends.count_article_transitions(tables.read("human"), tables.series())
