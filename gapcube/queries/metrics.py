"""Counts of people by gender, computed directly from the raw tables.

In every result, population 1 is everyone and population 2 is people with a stored ``sitelink_count`` above 0.
A person is counted once per dimension value, and is excluded from groupings on a dimension they have no value for.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapcube.model import (
    BIRTH_YEAR,
    BRIDGED_PROPERTIES,
    CITIZENSHIP,
    DEATH_YEAR,
    DIMENSIONS,
    EVERYONE,
    OCCUPATION,
    PROJECT,
    WITH_ARTICLE,
    CubeSpec,
    Property,
)
from gapcube.operators.coverage import coverage
from gapcube.operators.cube import count_people, cube
from gapcube.operators.projects import of_project_type
from gapcube.sources.tables import TableFolder

# The project_type value that identifies encyclopedias.
ENCYCLOPEDIA_PROJECT_TYPE = "wikipedia"


def metric_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by fill, population and gender."""
    return cube(TableFolder(spark, data_dir), CubeSpec(dimensions=())).drop(
        "properties"
    )


def metric_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by fill, population and gender, separately per year of birth and year of death."""
    value_expr = "coalesce(year_of_birth, year_of_death) AS year_value"
    return _count_by_each_dimension(
        TableFolder(spark, data_dir), (BIRTH_YEAR, DEATH_YEAR), value_expr
    )


def metric_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by fill, population and gender, separately per project, citizenship and occupation."""
    value_expr = "coalesce(sitelink, string(country), string(occupation)) AS dim_value"
    return _count_by_each_dimension(
        TableFolder(spark, data_dir), BRIDGED_PROPERTIES, value_expr
    )


def metric_project_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people with an article in the latest snapshot by gender, project and citizenship."""
    latest = TableFolder(spark, data_dir).latest()
    return count_people(latest, PROJECT, CITIZENSHIP, population=WITH_ARTICLE).drop(
        "fill_id"
    )


def metric_five_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people in the latest snapshot at the finest grain: by gender and all five dimensions."""
    return count_people(TableFolder(spark, data_dir).latest(), *DIMENSIONS).drop(
        "fill_id"
    )


def metric_cube_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per fill for every grouping of up to three of the five dimensions, suppressing small cells."""
    return cube(
        TableFolder(spark, data_dir),
        CubeSpec(DIMENSIONS, max_size=3, thresholds={2: 5, 3: 100}),
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people and articles covered by each of the 32 possible groupings, per fill and population."""
    tables = TableFolder(spark, data_dir)
    return coverage(
        tables, tables.read("fills"), CubeSpec(DIMENSIONS, max_size=len(DIMENSIONS))
    )


def metric_by_project_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by fill, project and gender, for encyclopedia projects only."""
    tables = TableFolder(spark, data_dir)
    filter_by_type = partial(
        of_project_type,
        projects=tables.read("wiki_project"),
        project_type=ENCYCLOPEDIA_PROJECT_TYPE,
    )
    counts_df = count_people(tables.changed({PROJECT.bridge: filter_by_type}), PROJECT)
    return counts_df.select("fill_id", "sitelink", "gender", "total")


def metric_custom_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the citizenship gap by counting people per fill and country, across projects and occupations."""
    spec = CubeSpec((PROJECT, OCCUPATION), (EVERYONE,), bias=CITIZENSHIP)
    return (
        cube(TableFolder(spark, data_dir), spec)
        .drop("population_id")
        .withColumnRenamed("country", "bias_value")
    )


def _count_by_each_dimension(
    tables: TableFolder, dimensions: tuple[Property, ...], value_expr: str
) -> DataFrame:
    counts_df = cube(tables, CubeSpec(dimensions), [(prop,) for prop in dimensions])
    return counts_df.selectExpr(
        "fill_id",
        "population_id",
        "int(properties) AS property_id",
        value_expr,
        "gender",
        "total",
    )
