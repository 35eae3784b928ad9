"""Sketch- and sample-based estimates for aggregations whose exact result needs unbounded state per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.model import (
    BIRTH_YEAR,
    CITIZENSHIP,
    EVERYONE,
    GENDER,
    PROJECT,
    Grouping,
    grouping_dimensions,
    grouping_name,
)
from gapcube.operators.cube import count_people, memberships, properties_column
from gapcube.operators.folding import (
    FillPacking,
    build_packed_profiles,
    mask_column_name,
)
from gapcube.operators.people import explode_profiles, build_profiles
from gapcube.operators.projects import with_project
from gapcube.scratch import materialize
from gapcube.session import run_concurrently, create_small_df
from gapcube.sources.tables import TableFolder, Tables

# A HyperLogLog sketch with 2^13 registers takes at most 8 KB and has a standard error of 1.2%.
SKETCH_LOG2_REGISTERS = 13


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_LOG2_REGISTERS)


def _cell_memberships(tables: Tables, groupings: Sequence[Grouping]) -> DataFrame:
    required_properties = [GENDER, *grouping_dimensions(groupings)]
    profiles_df = build_packed_profiles(
        tables,
        FillPacking.suited_to(tables, required_properties),
        required_properties,
        [EVERYONE],
    )
    return memberships(profiles_df, groupings, GENDER, [EVERYONE])


def estimate_distinct_people(tables: Tables) -> DataFrame:
    """Return the approximate distinct count of people across all fills, and the fill count, per project and gender."""
    return (
        _cell_memberships(tables, [(PROJECT,)])
        .groupBy("sitelink", "gender", "block")
        .agg(
            _hll_sketch("qid").alias("sketch"),
            F.bit_or(mask_column_name(EVERYONE)).alias("fills"),
        )
        .groupBy("sitelink", "gender")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people_estimate"),
            F.sum(F.bit_count("fills")).alias("fill_count"),
        )
    )


def build_cell_sketches(tables: Tables) -> DataFrame:
    """Return the exact ``total`` and a mergeable HyperLogLog ``sketch`` of people per fill, project and gender."""
    grouped = explode_profiles(build_profiles(tables, [PROJECT]), PROJECT).groupBy(
        "sitelink", "fill_id", "gender"
    )
    return grouped.agg(F.expr("count(*) AS total"), _hll_sketch("qid").alias("sketch"))


def roll_up_sketches(
    sketches_df: DataFrame, projects: DataFrame, group_col: str = "project_type"
) -> DataFrame:
    """Merge cell sketches by a column of the project table. The estimate counts a person in several projects once."""
    return (
        with_project(sketches_df, projects, group_col)
        .groupBy("fill_id", group_col, "gender")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people_estimate"),
            F.sum("total").alias("link_total"),
        )
    )


def compute_birth_year_quantiles(
    tables: Tables, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute birth year percentiles, such as ``p10``, per fill, project and gender.

    ``people`` counts those with a birth year. Years have low cardinality, so a histogram is mergeable, exact and
    no larger than a quantile sketch. A percentile is the first year whose cumulative share reaches that percentage.
    """
    partition_clause = "PARTITION BY sitelink, fill_id, gender"
    return (
        count_people(tables, PROJECT, BIRTH_YEAR)
        .selectExpr(
            "*",
            f"sum(total) OVER ({partition_clause} ORDER BY year_of_birth) AS born",
            f"sum(total) OVER ({partition_clause}) AS n",
        )
        .groupBy("fill_id", "sitelink", "gender")
        .agg(
            F.expr("sum(total) AS people"),
            *(
                F.expr(f"min(IF(100 * born >= {p:d} * n, year_of_birth, NULL)) AS p{p}")
                for p in percentiles
            ),
        )
    )


def estimate_cube_size(snapshot: Tables, groupings: Sequence[Grouping]) -> DataFrame:
    """Return the estimated cell count before suppression and the exact sum of cell totals, per grouping of one fill.

    Cells are hashed directly into one sketch per grouping, so they are never materialized or shuffled.
    """
    dimensions = grouping_dimensions(groupings)
    cell_hash = F.xxhash64("gender", *(prop.column for prop in dimensions))
    sizes_df = (
        _cell_memberships(snapshot, groupings)
        .groupBy("grouped")
        .agg(
            F.hll_sketch_estimate(_hll_sketch(cell_hash)).alias("cells_estimate"),
            F.expr("count(*) AS memberships"),
        )
        .select(properties_column(), "cells_estimate", "memberships")
    )
    grouping_names_df = create_small_df(
        snapshot.spark,
        [(grouping_name(grouping),) for grouping in groupings],
        "properties string",
    )
    return grouping_names_df.join(sizes_df, "properties", "left").fillna(0)


def find_heavy_hitter_cells(tables: Tables, min_share: float = 0.001) -> DataFrame:
    """Return the (gender, project, country) cells with at least ``min_share`` of their fill's occurrences.

    The cell count is bounded by the cardinality of the dimensions rather than the number of people, so
    map-side aggregation already has bounded state and the estimates are exact.
    """
    cells_df = materialize(count_people(tables, PROJECT, CITIZENSHIP))
    return (
        cells_df.join(
            cells_df.groupBy("fill_id").agg(F.sum("total").alias("fill_occurrences")),
            "fill_id",
        )
        .filter(F.col("total") / F.col("fill_occurrences") >= min_share)
        .withColumnRenamed("total", "total_estimate")
    )


def write_sample(
    tables: Tables, output_dir: str, one_in: int = 10, seed: int = 0
) -> TableFolder:
    """Write a deterministic sample of people and their sitelinks to a new table folder.

    Sampling uses a hash of the person ID, so it is consistent across fills, tables and runs, and each
    table is filtered during its own scan without a join.
    """

    def write_sampled_table(table_name: str, person_id_col: str) -> None:
        sampled_df = tables.read(table_name).filter(
            f"pmod(xxhash64({person_id_col}, {seed:d}), {one_in:d}) = 0"
        )
        sampled_df.write.parquet(f"{output_dir}/{table_name}.parquet")

    run_concurrently(
        tables.spark,
        lambda: write_sampled_table("human", "qid"),
        lambda: write_sampled_table("human_sitelink", "human_id"),
    )
    return TableFolder(tables.spark, output_dir)


def estimate_shares_from_sample(sample: Tables, one_in: int = 10) -> DataFrame:
    """Estimate the total and share per fill, project and gender from a sample of one in ``one_in`` people."""
    return count_people(sample, PROJECT).selectExpr(
        "fill_id",
        "sitelink",
        "gender",
        f"total * {one_in:d} AS total_estimate",
        "total / sum(total) OVER (PARTITION BY fill_id, sitelink) AS share_estimate",
    )
