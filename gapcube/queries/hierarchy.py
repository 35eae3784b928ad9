"""Graph queries over the occupation and class hierarchies, at arbitrary depth."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.model import OCCUPATION, OCCUPATION_CLASS
from gapcube.operators import hierarchy
from gapcube.operators.claims import get_transitive_members
from gapcube.operators.people import build_profiles
from gapcube.sources.tables import TableFolder


def occupation_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each occupation in the latest snapshot, with their distance in hops."""
    return hierarchy.find_ancestors(
        TableFolder(spark, data_dir).latest().read("occupation_parent")
    ).drop("fill_id")


def occupation_superclass_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the latest snapshot's occupations three levels up, with a bitmask of the levels each appears at."""
    latest = TableFolder(spark, data_dir).latest()
    expanded_df = hierarchy.with_superclasses(
        latest.read("human_occupation"), latest.read("occupation_parent"), levels=3
    )
    return expanded_df.drop("fill_id")


def metric_by_occupation_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct people in the latest snapshot by gender and occupation, including descendant occupations."""
    latest = TableFolder(spark, data_dir).latest()
    counts_df = hierarchy.count_under_ancestors(
        build_profiles(latest, [OCCUPATION]), latest.read("occupation_parent")
    )
    return counts_df.drop("fill_id")


def occupation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the occupations that are their own ancestors in each fill, grouped by cycle so editors can fix them."""
    return hierarchy.find_cycles(TableFolder(spark, data_dir).read("occupation_parent"))


def occupation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each fill's occupation graph, exposing branches outside the main tree."""
    tables = TableFolder(spark, data_dir)
    return hierarchy.find_occupation_families(
        tables.read("occupation_parent"), tables.read("human_occupation")
    )


def class_members_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all instances of the occupation class or any of its transitive subclasses."""
    return get_transitive_members(
        TableFolder(spark, data_dir).read("entity_claim"), OCCUPATION_CLASS
    )
