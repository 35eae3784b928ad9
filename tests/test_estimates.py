"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from gapcube import TableFolder
from gapcube.queries import estimates, estimates_sql
from gapcube.reports.estimates import write_sample
from tests.support import collect_sorted, sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_distinct_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the distinct count (second-to-last column) is within tolerance and other columns match exactly."""
    assert [(*row[:-2], row[-1]) for row in estimated] == [
        (*row[:-2], row[-1]) for row in exact
    ]
    errors = [(abs(a[-2] - b[-2]), b[-2]) for a, b in zip(estimated, exact)]
    assert all(error <= max(0.06 * exact_count, 2) for error, exact_count in errors)


def test_approx_people_ever_covered(spark, folder):
    exact = sql_rows(estimates_sql.EXACT_PEOPLE_EVER_COVERED, folder)
    assert_close_distinct_counts(
        collect_sorted(estimates.approx_people_ever_covered(spark, folder)), exact
    )


def test_sketch_rollup_by_project_type(spark, folder):
    exact = sql_rows(estimates_sql.EXACT_PEOPLE_BY_PROJECT_TYPE, folder)
    assert_close_distinct_counts(
        collect_sorted(estimates.sketch_rollup_by_project_type(spark, folder)), exact
    )


def test_approx_cube_size(spark, folder):
    assert_close_distinct_counts(
        collect_sorted(estimates.approx_cube_size(spark, folder)),
        sql_rows(estimates_sql.EXACT_CUBE_SIZE, folder),
    )


def test_approx_birth_year_quantiles(spark, folder):
    years_by_group = defaultdict(list)
    for *key, year in sql_rows(
        f"SELECT fill_id, sitelink, gender, year_of_birth {estimates_sql.PROJECT_MEMBERS}",
        folder,
    ):
        if year is not None:
            years_by_group[*key].append(year)
    rows = collect_sorted(estimates.approx_birth_year_quantiles(spark, folder))
    assert [row[:4] for row in rows] == [
        (*key, len(years)) for key, years in years_by_group.items()
    ]
    for row, years in zip(rows, years_by_group.values()):
        assert row[4] <= row[5] <= row[6]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in years
            assert (
                sum(year < estimate for year in years)
                <= (quantile + 0.01) * len(years) + 1
            )
            assert (
                sum(year <= estimate for year in years)
                >= (quantile - 0.01) * len(years) - 1
            )


def test_sampled_totals(spark, folder):
    exact = Counter(
        sql_rows(
            f"SELECT fill_id, sitelink, gender {estimates_sql.PROJECT_MEMBERS}", folder
        )
    )
    rows = collect_sorted(estimates.sampled_gender_share(spark, folder))
    estimated = {row[:3]: row[3] for row in rows}
    share_totals = Counter()
    for row in rows:
        share_totals[row[:2]] += row[4]
    assert estimated.keys() <= exact.keys()
    assert all(
        abs(estimated.get(cell, 0) - n) <= 18 * math.sqrt(n) + 30
        for cell, n in exact.items()
    )
    assert all(total == pytest.approx(1) for total in share_totals.values())


def test_sample_keeps_all_rows_of_sampled_people_across_fills(
    spark, medium_dir, tmp_path
):
    source = TableFolder(spark, medium_dir)
    sample = write_sample(source, str(tmp_path))
    sampled_qids = {qid for (qid,) in collect_sorted(sample.read("human"), "qid")}
    assert len(sampled_qids) / len(
        set(collect_sorted(source.read("human"), "qid"))
    ) == pytest.approx(0.1, abs=0.02)
    for table_name in ("human", "human_sitelink"):
        sample_rows, source_rows = (
            [
                row
                for row in collect_sorted(tables.read(table_name))
                if row[1] in sampled_qids
            ]
            for tables in (sample, source)
        )
        assert sample_rows == source_rows
