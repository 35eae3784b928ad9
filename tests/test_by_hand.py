"""Test reports on small tables against manually calculated results."""

from datetime import UTC, date, datetime

import pytest
from pytest import approx

from gapcube import Warehouse
from gapcube.errors import InputError
from gapcube.fills import ids_of
from gapcube.operators.claims import get_labelled_members
from gapcube.operators.people import build_profiles
from gapcube.plans.archive import restore_from_archive, write_archive
from gapcube.plans.reconciliation import reconcile_feed
from gapcube.plans.retention import purge_old_fills
from gapcube.queries import reports, snapshots
from gapcube.sources.snapshot_files import FILE_NAMES
from tests.support import make_fill_row, collect_sorted, write_landing


def published(count: int) -> list[tuple]:
    return [
        make_fill_row(fill_id, f"2024-01-{fill_id:02d}", active=True)
        for fill_id in range(1, count + 1)
    ]


def test_restores_purged_snapshots_from_archive(
    spark, make_tables, warehouse: Warehouse, tmp_path
):
    warehouse.import_tables(
        make_tables(
            fills=published(4),
            human=[
                (1, 7, 701, 1950, None, 1),
                (2, 7, 702, 1950, 2024, None),
                (4, 7, 701, 1950, None, 1),
            ]
            + [(2, 8, None, None, None, 0)],
            human_sitelink=[(1, 7, "a"), (4, 7, "a"), (4, 7, "b")],
            human_country=[(2, 8, 30)],
        )
    )
    columns = build_profiles(warehouse).columns
    expected = collect_sorted(build_profiles(warehouse))
    write_archive(warehouse, str(tmp_path))
    purged_ids = ids_of(purge_old_fills(warehouse, date(2025, 1, 1)))
    assert purged_ids == [1, 2, 3, 4] and warehouse.read("human").isEmpty()
    assert (
        "sitelink_count" in columns
        and collect_sorted(
            restore_from_archive(spark, str(tmp_path), purged_ids), *columns
        )
        == expected
    )


def test_release_check_classifies_each_snapshot(spark, make_tables):
    genders_by_fill = {
        1: [701, 701, 701, 702],
        2: [701, 701, 701, 702],
        3: [701, 701, 702, None],
        4: [701, 702],
        5: [],
    }
    people = [
        (fill_id, qid, gender, None, None, 0)
        for fill_id, genders in genders_by_fill.items()
        for qid, gender in enumerate(genders)
    ]
    assert collect_sorted(
        snapshots.snapshot_release_check(
            spark, make_tables(fills=published(5), human=people).folder
        )
    ) == [
        (1, None, 4, 0, None, "first"),
        (2, 1, 4, 4, 0, "ok"),
        (3, 2, 4, 4, 0.25, "shifted"),
        (4, 3, 2, 4, 0.25, "shrunk"),
        (5, 4, 0, 2, None, "empty"),
    ]


def test_share_intervals_match_wilson_score_intervals(spark, make_tables):
    members = [("a", 701)] * 10 + [("b", 701)] * 2 + [("b", 702)] * 8
    tables = make_tables(
        fills=published(1),
        human=[
            (1, qid, gender, None, None, 1) for qid, (_, gender) in enumerate(members)
        ],
        human_sitelink=[(1, qid, code) for qid, (code, _) in enumerate(members)],
    )
    # 95% Wilson score intervals for 10, 0, 2 and 8 out of 10, as listed in reference tables.
    expected = [
        ("a", 701, 10, 1.0, 0.7225, 1.0, 0.6, "above"),
        ("a", 702, 0, 0.0, 0.0, 0.2775, 0.4, "below"),
        ("b", 701, 2, 0.2, 0.0567, 0.5098, 0.6, "below"),
        ("b", 702, 8, 0.8, 0.4902, 0.9433, 0.4, "above"),
    ]
    assert collect_sorted(reports.gender_share_intervals(spark, tables.folder)) == [
        approx(row, abs=1e-4) for row in expected
    ]


def test_segregation_is_half_the_l1_distance_between_distributions(spark, make_tables):
    members = [(30, 701, 50)] * 3 + [
        (30, 701, 51),
        (30, 702, 50),
        (30, 702, 52),
        (31, 701, 50),
    ]
    tables = make_tables(
        fills=published(1),
        human=[
            (1, qid, gender, None, None, 0)
            for qid, (_, gender, _) in enumerate(members)
        ],
        human_country=[
            (1, qid, country) for qid, (country, _, _) in enumerate(members)
        ],
        human_occupation=[
            (1, qid, occupation) for qid, (_, _, occupation) in enumerate(members)
        ],
    )
    actual = collect_sorted(reports.occupation_segregation(spark, tables.folder))
    assert actual == [(30, 701, 4, 2, 0.5), (30, 702, 2, 4, 0.5), (31, 701, 1, 0, None)]


def test_first_article_rates_count_only_people_in_both_snapshots(spark, make_tables):
    sitelink_counts = [(0, 1), (0, 0), (0, 0), (0, 0), (2, 0), (1, 5), (None, 1)]
    people = [
        (fill_id, qid, 701, None, None, n)
        for qid, pair in enumerate(sitelink_counts)
        for fill_id, n in enumerate(pair, 1)
    ]
    tables = make_tables(
        fills=published(2), human=[*people, (2, 99, 701, None, None, 1)]
    )
    assert collect_sorted(reports.first_article_rates(spark, tables.folder)) == [
        (2, 701, 4, 1, 2, 1, 0.25, 0.5)
    ]


def test_expected_counts_are_stratified_by_min_occupation_id_and_century(
    spark, make_tables
):
    people = [
        (701, 1950),
        (701, 1999),
        (701, 1900),
        (702, 1901),
        (702, None),
        (None, 1950),
        (703, 1899),
    ]
    tables = make_tables(
        fills=published(1),
        human=[(1, qid, *person, None, 0) for qid, person in enumerate(people, 1)],
        human_occupation=[(1, 1, 60), *((1, qid, 50) for qid in (1, 2, 3, 4, 6, 7))],
        human_sitelink=[(1, 3, "b"), *((1, qid, "a") for qid in (1, 3, 5, 6, 99))],
    )
    # Gender 701 makes up 3/4 of occupation 50 in the 1900s. The only person with no occupation or birth year is 702.
    expected = [("a", 701, 2, 1.5, 4 / 3), ("a", 702, 1, 1.5, 2 / 3)]
    expected += [("b", 701, 1, 0.75, 4 / 3), ("b", 702, 0, 0.25, 0)]
    assert collect_sorted(
        reports.occupation_adjusted_gap(spark, tables.folder)
    ) == list(map(approx, expected))


def test_weights_by_sitelink_count_and_counts_dual_citizens_in_both_countries(
    spark, make_tables
):
    people = [
        (701, 1),
        (701, 2),
        (701, 9),
        (701, 4),
        (702, 16),
        (702, 0),
        (702, None),
        (None, 5),
    ]
    tables = make_tables(
        human=[
            (1, qid, gender, None, None, count)
            for qid, (gender, count) in enumerate(people)
        ],
        human_country=[(1, 4, 31), *((1, qid, 30) for qid in range(9))],
    )
    assert collect_sorted(reports.sitelink_weighted_metric(spark, tables.folder)) == [
        (1, 30, 701, 4, 16, 0.8, 0.5, 3),
        (1, 30, 702, 1, 16, 0.2, 0.5, 16),
        (1, 31, 702, 1, 16, 1, 1, 16),
    ]


def test_decades_round_down_and_country_labels_fall_back_to_english(spark, make_tables):
    people = [
        (701, -5),
        (701, 1950),
        (702, 1959),
        (702, 1955),
        (702, 1951),
        (702, None),
    ]
    labels = [
        (30, "fr", None),
        (30, "fr", "late"),
        (30, "en", "Thirty"),
        (31, "en", "Other"),
        (31, "fr", "Autre"),
    ]
    tables = make_tables(
        fills=published(1),
        human=[(1, qid, *person, None, 0) for qid, person in enumerate(people)],
        human_country=[(1, 2, 31), *((1, qid, 30) for qid in range(7))],
        entity_label=[
            (label_id, None, *label) for label_id, label in enumerate(labels)
        ],
    )
    assert collect_sorted(
        reports.gender_gap_by_country_decade(spark, tables.folder)
    ) == [
        (30, -10, 701, "Thirty", 1, 1, 1),
        (30, 1950, 701, "Thirty", 1, 0.25, 2),
        (30, 1950, 702, "Thirty", 3, 0.75, 3),
        (31, 1950, 702, "Autre", 1, 1, 1),
    ]


def test_worklist_returns_top_20_missing_people_by_sitelink_count(spark, make_tables):
    project_types = {"a": "wikipedia", "unused": "wikipedia", "c": "news"}
    tables = make_tables(
        fills=published(1),
        human=[
            (1, 30, 702, None, None, 0),
            *((1, qid, 701, None, None, 99 - qid) for qid in range(23)),
        ],
        human_sitelink=[(1, 22, "a"), (1, 22, "x"), (1, 21, "x"), (1, 30, "a")]
        + [(1, qid, "c") for qid in range(1, 23)],
        wiki_project=[
            (project_id, code, project_type, None, None)
            for project_id, (code, project_type) in enumerate(project_types.items())
        ],
        entity_label=[(1, None, 30, "fr", "Trente"), (2, None, 30, "en", "Thirty")],
    )
    assert collect_sorted(reports.missing_article_worklist(spark, tables.folder)) == [
        ("a", 701, 1, 21, 2, None),
        *(("a", 701, qid + 1, qid, 1, None) for qid in range(1, 20)),
        ("unused", 701, 1, 22, 3, None),
        ("unused", 701, 2, 21, 2, None),
        *(("unused", 701, qid + 2, qid, 1, None) for qid in range(1, 19)),
        ("unused", 702, 1, 30, 1, "Thirty"),
    ]


def test_metric_delta_suppresses_count_of_cell_below_threshold(spark, make_tables):
    person_keys = [(1, 4), *((fill_id, qid) for fill_id in (1, 2) for qid in range(4))]
    tables = make_tables(
        fills=published(3),
        human=[(*key, 701, 1950, None, 1) for key in person_keys]
        + [
            (2, 8, 702, None, None, 0),
            (1, 9, 703, None, None, 0),
            (2, 9, 703, None, None, 0),
        ],
        human_sitelink=[(*key, "a") for key in [*person_keys, (2, 4)]],
    )
    assert collect_sorted(reports.metric_delta(spark, tables.folder)) == [
        (701, None, None, None, 5, 4, "changed"),
        (701, None, None, 1950, 5, 4, "changed"),
        (701, "a", None, None, 5, 4, "changed"),
        (701, "a", None, 1950, 5, None, "vanished"),
        (702, None, None, None, None, 1, "appeared"),
    ]


def test_integrity_audit_counts_each_violation_once(spark, make_tables):
    people = [(701, 1950, 1950, 1), (None, 2030, 2025, 2), (701, None, 2025, None)]
    people += [(701, 2024, None, 0), (701, 5, -5, 1)]
    tables = make_tables(
        fills=published(2),
        human=[(1, qid, *person) for qid, person in enumerate(people)],
        human_sitelink=[
            (1, 0, "a"),
            (1, 1, "a"),
            (1, 2, "a"),
            (1, 9, "a"),
            (1, 9, "b"),
            (2, 0, "a"),
        ],
        human_country=[(1, 0, 30), (1, 9, 30)],
    )
    actual = collect_sorted(snapshots.snapshot_integrity_audit(spark, tables.folder))
    assert actual == [(1, 5, 1, 2, 1, 3, 2, 1, 0), (2, 0, 0, 0, 0, 0, 1, 0, 0)]


def test_class_members_can_be_ordered_and_limited(make_tables):
    tables = make_tables(
        entity_claim=[(qid, 31, "Q7") for qid in (4, 3, 2, 1, 1)],
        entity_label=[
            (1, 1, 2, "en", "b"),
            (2, 1, 3, "en", "Z"),
            (3, 1, 4, "en", "b"),
            (4, 1, 1, "fr", "A"),
        ],
    )

    def get_member_qids(**options) -> list[int]:
        members_df = get_labelled_members(
            tables.read("entity_claim"), tables.read("entity_label"), 7, "en", **options
        )
        return [row.qid for row in members_df.collect()]

    assert get_member_qids(order_by_label=True) == [3, 2, 4, 1]
    assert (
        get_member_qids(order_by_label=True, limit=2),
        get_member_qids(limit=2),
    ) == ([3, 2], [1, 2])


def test_reconciles_change_feed_against_next_dump(spark, make_tables, tmp_path):
    before_cutoff = datetime(2024, 1, 7, 23, 59, tzinfo=UTC)
    at_cutoff = datetime(2024, 1, 8, tzinfo=UTC)
    tables = make_tables(
        fills=published(1),
        human=[
            (1, 1, 701, None, None, 0),
            (1, 2, None, None, None, 0),
            (1, 3, None, None, None, 0),
        ],
        human_country=[(1, 9, 30)],
        human_change=[
            (10, 1, before_cutoff, at_cutoff, False, 702, None, 2024, [30], None, None),
            (11, 2, at_cutoff, at_cutoff, False, None, 1950, None, None, None, None),
            (
                12,
                3,
                before_cutoff,
                before_cutoff,
                True,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )
    landing = write_landing(spark, tmp_path, {"dumps/kb-20240108-all.json.gz": []})
    args = tables, tables.read("human_change"), landing, str(tmp_path / "report")
    with pytest.raises(InputError):
        reconcile_feed(*args)
    files = dict.fromkeys(FILE_NAMES, []) | {
        "human.csv": ["1,702", r"2,\N,1950"],
        "human_sitelink.csv": ["8,a"],
    }
    write_landing(spark, tmp_path / "parsed" / "20240108", files)
    report = reconcile_feed(*args)
    assert collect_sorted(report.differences) == [
        (1, 21, "701", "removed", "caught", 10),
        (1, 21, "702", "added", "caught", 10),
        (1, 27, "30", "added", "unconfirmed", 10),
        (2, 569, "1950", "added", "missed", None),
        (3, 31, "person", "removed", "caught", 12),
    ]
    assert collect_sorted(report.summary) == [
        (21, 2, 0, 0),
        (27, 0, 0, 1),
        (31, 1, 0, 0),
        (569, 0, 1, 0),
    ]
