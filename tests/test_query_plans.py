"""Test the physical plan properties that keep the aggregations scalable."""

import re

import pytest

from gapcube import TableFolder, Warehouse
from gapcube.operators.cube import cube
from gapcube.queries import cells, files, metrics, reports, snapshots
from gapcube.scratch import unique_name
from tests.support import collect_sorted


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_scans_push_down_fill_filter_and_prune_columns(spark, small_dir, capsys):
    plan = get_query_plan(metrics.metric_project_citizenship(spark, small_dir), capsys)
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(fill_id,", plan))
        == steps(plan, "Scan")
        == 3
    )
    assert "year_of_birth" not in plan


@pytest.mark.parametrize(
    ("fill_ids", "shuffles_per_table"), [([15], 1), ([12, 13, 15], 2)]
)
def test_all_groupings_share_one_scan_per_table_and_one_aggregation(
    spark, small_dir, capsys, fill_ids, shuffles_per_table
):
    plan = get_query_plan(cube(TableFolder(spark, small_dir).at(fill_ids)), capsys)
    assert (steps(plan, "Scan"), steps(plan, "BroadcastExchange")) == (3, 0)
    assert steps(plan, "Exchange") == 3 * shuffles_per_table + 1


def test_coverage_prunes_bridge_table_value_columns(spark, small_dir, capsys):
    plan = get_query_plan(metrics.metric_coverage(spark, small_dir), capsys)
    assert (
        len(
            re.findall(
                "ReadSchema: struct<fill_id:bigint,human_id:bigint(?:,superclass:int)?>",
                plan,
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("query", "filters"),
    [
        (
            cells.lookup_cells_range,
            [
                "GreaterThanOrEqual(year_of_birth,1900)",
                "LessThanOrEqual(year_of_birth,1999)",
            ],
        ),
        (
            cells.lookup_cells_by_property,
            ["EqualTo(sitelink,velanwiki)", "EqualTo(country,1950)", "(gender,702)"],
        ),
        (cells.lookup_cells_positional, ["EqualTo(sitelink,velanwiki)"]),
        (
            metrics.metric_five_dimensions,
            ["IsNotNull(year_of_birth)", "IsNotNull(year_of_death)"],
        ),
    ],
)
def test_cell_predicates_are_pushed_down(spark, small_dir, capsys, query, filters):
    pushed_filters = "".join(
        re.findall("PushedFilters: .*", get_query_plan(query(spark, small_dir), capsys))
    )
    assert all(predicate in pushed_filters for predicate in filters)


def test_dimension_shared_by_all_groupings_avoids_outer_join(spark, small_dir, capsys):
    assert "LeftOuter" not in get_query_plan(
        metrics.metric_five_dimensions(spark, small_dir), capsys
    )


def test_project_type_filter_precedes_sitelink_shuffle(spark, small_dir, capsys):
    plan_tree = get_query_plan(
        metrics.metric_by_project_type(spark, small_dir), capsys
    ).split("\n\n")[0]
    assert (
        "Exchange"
        not in re.search("BroadcastHashJoin LeftSemi(.*?)Scan", plan_tree, re.DOTALL)[1]
    )


def test_warehouse_prunes_partitions_by_fill_id(spark, small_dir, warehouse, capsys):
    warehouse.copy_fills(TableFolder(spark, small_dir), ["human"], [13, 15])
    assert re.search(
        r"PartitionFilters: .*fill_id#\d+L = 15",
        get_query_plan(warehouse.at([15]).read("human"), capsys),
    )


@pytest.mark.parametrize("fill_ids", [[15], [13, 15]])
def test_bucketed_warehouse_shuffles_only_for_cell_aggregation(
    spark, small_dir, tmp_path, capsys, fill_ids
):
    source = TableFolder(spark, small_dir).at(fill_ids)
    warehouse = Warehouse(spark, unique_name("bucketed"), str(tmp_path), buckets=4)
    warehouse.copy_fills(source, ["human", "human_sitelink"], fill_ids)
    warehouse.table("human_country").insert_missing(
        source.read("human_country"), fill_ids
    )
    cube_df = cube(warehouse.at(fill_ids))
    assert steps(get_query_plan(cube_df, capsys), "Exchange") == 1
    assert collect_sorted(cube_df) == collect_sorted(cube(source))


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    assert re.search(
        r"row_number\(\), 11, Partial",
        get_query_plan(reports.top_occupations_by_country(spark, small_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        metrics.metric_by_bridge,
        reports.gender_share_trend,
        snapshots.snapshot_diff,
        files.malformed_line_report,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, capsys, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_query_plan(query(spark, small_dir), capsys),
    )
