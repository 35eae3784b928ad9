"""Reports on how counts change between snapshots."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.fills import Fill, ids_of
from gapcube.model import EVERYONE, STANDARD_CUBE, CubeSpec, grouping_dimensions
from gapcube.operators.cube import cube
from gapcube.operators.history import fill_id_array
from gapcube.sources.tables import Tables, fill_id_filter


def compute_share_trend(counts_df: DataFrame, series: Sequence[Fill]) -> DataFrame:
    """Build a dense time series of totals, shares and their changes from counts per fill, project and gender."""
    fill_structs = ", ".join(
        f"struct({fill.fill_id}, '{fill.dump_date}')" for fill in series
    )
    series_window = "OVER (PARTITION BY sitelink, gender ORDER BY dump_date, fill_id)"
    return (
        # Repartition by project so that the aggregation and both windows share one shuffle.
        counts_df.repartition("sitelink")
        .groupBy("sitelink", "gender")
        .agg(F.expr("map_from_entries(collect_list(struct(fill_id, total))) AS totals"))
        .selectExpr(
            "*",
            f"inline(CAST(array({fill_structs}) AS array<struct<fill_id: bigint, dump_date: date>>))",
        )
        .selectExpr(
            "fill_id",
            "dump_date",
            "sitelink",
            "gender",
            "coalesce(totals[fill_id], 0) AS total",
        )
        .selectExpr(
            "*",
            "try_divide(total, sum(total) OVER (PARTITION BY sitelink, fill_id)) AS share",
        )
        .selectExpr(
            "*",
            f"total - lag(total) {series_window} AS total_change",
            f"lag(share) {series_window} AS previous_share",
        )
    )


def find_changed_cells(tables: Tables, spec: CubeSpec = STANDARD_CUBE) -> DataFrame:
    """Return the cells that 'appeared', 'vanished' or 'changed' between the last two fills of the series.

    Thresholds are applied before the comparison, so suppressed counts are never exposed.
    """
    fill_ids = ids_of(tables.series())
    last_two_ids = fill_ids[-2:] if len(fill_ids) > 1 else []
    change_type_expr = "CASE WHEN old_total IS NULL THEN 'appeared' WHEN new_total IS NULL THEN 'vanished' ELSE 'changed' END"
    return (
        _compare_cell_totals(tables, spec, old=last_two_ids[:1], new=last_two_ids[1:])
        .filter("NOT old_total <=> new_total")
        .selectExpr("* EXCEPT (properties)", f"{change_type_expr} AS change_type")
    )


def find_added_cells(tables: Tables, spec: CubeSpec = STANDARD_CUBE) -> DataFrame:
    """Return the cells present in the latest published fill and in no other published fill, with their ``total``."""
    latest_fill_id = tables.fills().latest().fill_id
    other_fill_ids = [
        fill_id
        for fill_id in ids_of(tables.fills().published())
        if fill_id != latest_fill_id
    ]
    cells_df = _compare_cell_totals(
        tables, spec, old=other_fill_ids, new=[latest_fill_id]
    )
    return (
        cells_df.filter("old_total IS NULL")
        .drop("old_total")
        .withColumnRenamed("new_total", "total")
    )


def _compare_cell_totals(
    tables: Tables, spec: CubeSpec, old: Sequence[int], new: Sequence[int]
) -> DataFrame:
    """Return each cell's maximum total over the ``old`` fills and over the ``new`` fills, using a single cube."""
    cell_cols = [
        prop.column for prop in (spec.bias, *grouping_dimensions(spec.groupings))
    ]
    return (
        cube(tables.at([*old, *new]), replace(spec, populations=(EVERYONE,)))
        .groupBy(*cell_cols, "properties")
        .agg(
            F.expr(f"max(IF({fill_id_filter(old)}, total, NULL)) AS old_total"),
            F.expr(f"max(IF({fill_id_filter(new)}, total, NULL)) AS new_total"),
        )
    )


def count_article_transitions(human_df: DataFrame, series: Sequence[Fill]) -> DataFrame:
    """Count the people who gained their first article or lost their last, per gender and pair of consecutive fills.

    Only people with a non-null ``sitelink_count`` in both fills are included, grouped by their gender in the later
    fill. The gain rate is relative to those who had no article in the earlier fill, the loss rate to those who had one.
    """
    fill_position_expr = f"array_position({fill_id_array(series)}, fill_id)"
    person_window = "OVER (PARTITION BY qid ORDER BY at)"
    return (
        human_df.filter(fill_id_filter(ids_of(series)))
        .selectExpr(
            "fill_id",
            "qid",
            "gender",
            f"{fill_position_expr} AS at",
            "sitelink_count > 0 AS has",
        )
        .selectExpr(
            "*",
            f"IF(lag(at) {person_window} = at - 1, lag(has) {person_window}, NULL) AS had",
        )
        .dropna()
        .groupBy("fill_id", "gender")
        .agg(
            F.expr("count_if(NOT had) AS without_article"),
            F.expr("count_if(has AND NOT had) AS gained"),
            F.expr("count_if(had) AS with_article"),
            F.expr("count_if(had AND NOT has) AS lost"),
        )
        .selectExpr(
            "*",
            "try_divide(gained, without_article) AS gain_rate",
            "try_divide(lost, with_article) AS loss_rate",
        )
    )
