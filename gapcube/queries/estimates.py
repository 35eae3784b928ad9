"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.model import DIMENSIONS, enumerate_groupings
from gapcube.reports import estimates
from gapcube.scratch import scratch_path, write_table
from gapcube.sources.tables import TableFolder


def approx_people_ever_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per project and gender across all fills."""
    return estimates.estimate_distinct_people(TableFolder(spark, data_dir))


def sketch_rollup_by_project_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per fill, project and gender, then merge the sketches to estimate people per project type."""
    tables = TableFolder(spark, data_dir)
    sketches = write_table(
        estimates.build_cell_sketches(tables), scratch_path(spark, "cell_sketch")
    )
    return estimates.roll_up_sketches(sketches, tables.read("wiki_project"))


def approx_birth_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of birth year per fill, project and gender."""
    return estimates.compute_birth_year_quantiles(TableFolder(spark, data_dir))


def approx_cube_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cells in each of the 32 possible groupings for the latest snapshot."""
    return estimates.estimate_cube_size(
        TableFolder(spark, data_dir).latest(), enumerate_groupings(DIMENSIONS)
    )


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: (gender, project, citizenship) cells that account for at least 0.1% of their fill."""
    return estimates.find_heavy_hitter_cells(
        TableFolder(spark, data_dir), min_share=0.001
    )


def sampled_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of people and use it to estimate the project counts."""
    sample = estimates.write_sample(
        TableFolder(spark, data_dir), scratch_path(spark, "sample"), one_in=10
    )
    return estimates.estimate_shares_from_sample(sample, one_in=10)
