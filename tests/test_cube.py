from collections import Counter
from itertools import product

import pytest

from gapcube import (
    BIRTH_YEAR,
    CITIZENSHIP,
    DEATH_YEAR,
    EVERYONE,
    GENDER,
    PROJECT,
    CubeSpec,
    Population,
    TableFolder,
)
from gapcube.model import DIMENSIONS, grouping_name
from gapcube.operators.cube import count_people, cube
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_sorted


def test_population_filter_can_reference_dimension_column(make_tables):
    living = Population(3, "LIVING", "year_of_death IS NULL")
    tables = make_tables(human=[(1, 1, 701, 1900, 1980, 0), (1, 2, 701, 1900, None, 0)])
    counts_df = cube(
        tables, CubeSpec((BIRTH_YEAR, DEATH_YEAR), (living,), thresholds={})
    )
    assert collect_sorted(counts_df, "properties", "total") == [("", 1), ("569", 1)]


@pytest.mark.parametrize("fill_ids", [[1], [1, 2]])
def test_duplicate_person_counts_once_for_single_and_multiple_fills(
    make_tables, fill_ids
):
    tables = make_tables(
        human=[(1, 1, 701, None, None, 1)] * 2, human_sitelink=[(1, 1, "a")]
    )
    assert collect_sorted(count_people(tables.at(fill_ids), PROJECT)) == [
        (1, 701, "a", 1)
    ]


def test_pruning_is_exact_when_parent_groupings_are_not_requested(spark, odd_dir):
    tables = TableFolder(spark, odd_dir)
    grouping = (PROJECT, GENDER, BIRTH_YEAR)
    unpruned_df, pruned_df = (
        cube(
            tables,
            CubeSpec(grouping, thresholds=thresholds, bias=CITIZENSHIP),
            [grouping],
        )
        for thresholds in ({}, {2: 1000, 3: 4})
    )
    assert (
        collect_sorted(pruned_df)
        == collect_sorted(unpruned_df.filter("total >= 4"))
        != []
    )


def test_any_property_can_be_the_bias_dimension(make_tables):
    tables = make_tables(
        human=[(1, 1, 701, None, None, 0), (1, 2, None, None, None, 0)],
        human_sitelink=[(1, 1, "a"), (1, 2, "a")],
    )
    assert collect_sorted(count_people(tables, bias=PROJECT)) == [(1, "a", 2)]
    assert collect_sorted(count_people(tables, GENDER, bias=PROJECT)) == [
        (1, "a", 701, 1)
    ]


@pytest.mark.parametrize(
    "thresholds", [{}, {2: 5, 3: 3, 4: 2}, {1: 30, 2: 2, 3: 8, 5: 2}, {3: 20}]
)
def test_all_64_aggregations_match_brute_force_counts(spark, odd_dir, thresholds):
    rows_by_table = generate_edge_case_tables()
    spec = CubeSpec(DIMENSIONS, max_size=5, thresholds=thresholds)
    cell_counts = Counter()
    for fill_id, qid, gender, birth_year, death_year, sitelink_count in rows_by_table[
        "human"
    ]:
        dimension_values = {
            prop: {
                v for f, q, v in rows_by_table[prop.bridge] if (f, q) == (fill_id, qid)
            }
            for prop in DIMENSIONS
            if prop.bridge
        }
        dimension_values |= {
            BIRTH_YEAR: {birth_year} - {None},
            DEATH_YEAR: {death_year} - {None},
        }
        for grouping, population in product(
            spec.groupings, [1, 2] if sitelink_count else [1]
        ):
            for cell in product(
                {gender} - {None},
                *(
                    dimension_values[prop] if prop in grouping else [None]
                    for prop in DIMENSIONS
                ),
            ):
                cell_counts[fill_id, population, grouping, *cell] += 1
    expected = {
        (f, p, grouping_name(g), *cell, n)
        for (f, p, g, *cell), n in cell_counts.items()
        if n >= spec.threshold(g)
    }
    actual = collect_sorted(cube(TableFolder(spark, odd_dir), spec))
    assert len(actual) == len(expected) and set(actual) == expected


@pytest.mark.parametrize(
    "settings",
    [
        {"bias": PROJECT},
        {"max_size": -1},
        {"populations": ()},
        {"populations": (EVERYONE,) * 2},
    ],
)
def test_cube_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CubeSpec(**settings)
