from datetime import date
from pathlib import Path

import pytest

from gapcube import TableFolder
from gapcube.errors import FillError
from gapcube.fills import Fill, Fills, ids_of
from gapcube.model import STANDARD_CUBE
from gapcube.operators.snapshots import describe_fills, read_at_dates
from gapcube.settings import Settings
from tests.support import make_fill_row, collect_sorted


def make_fills(*rows) -> Fills:
    return Fills(Fill(*row) for row in rows)


def test_latest_fill_is_selected_by_date_and_state_not_id():
    fills = make_fills(
        make_fill_row(1, "2024-01-08", active=True),
        make_fill_row(2, "2024-01-01", active=True),
        make_fill_row(3, "2024-01-15", active=None),
        make_fill_row(4, "2024-01-22", active=False),
    )
    assert fills.latest().fill_id == fills.resolve(None).fill_id == 1
    assert fills.resolve(date(2024, 1, 15)).fill_id == 3
    assert fills.resolve(date(2024, 1, 22)) is None


@pytest.mark.parametrize("states", [[], [None], [True, True]])
def test_raises_when_latest_fill_is_missing_or_ambiguous(states):
    with pytest.raises(FillError):
        make_fills(
            *(
                make_fill_row(n, "2024-01-01", active=state)
                for n, state in enumerate(states)
            )
        ).latest()


def test_fill_expires_only_after_last_day_of_retention():
    fills = make_fills(
        make_fill_row(1, "2024-02-12"),
        make_fill_row(2, "2024-02-11"),
        make_fill_row(3, "2024-01-01", deleted_date="x"),
    )
    assert ids_of(fills.expired(date(2024, 5, 12), 90)) == [2]


def test_spark_and_registry_parse_detail_json_consistently(make_tables):
    details = [
        None,
        "",
        "{",
        "[true]",
        "true",
        '{"active": 1}',
        '{"active": 0}',
        '{"active": "null"}',
        '{ "active" : null }',
    ]
    details += [
        '{"active": true, "stages": 3, "deleted_date": null}',
        '{"active": false, "deleted_date": ""}',
    ]
    tables = make_tables(
        fills=[(n, date(2024, 1, 1), 1, detail) for n, detail in enumerate(details)]
    )
    actual = collect_sorted(
        describe_fills(tables.read("fills")),
        "fill_id",
        "fill_state",
        "is_purged",
        "failed_stages",
    )
    assert actual == [
        (fill.fill_id, fill.state, fill.is_purged, []) for fill in tables.fills()
    ]
    assert [row[1] for row in actual] == ["none"] * 8 + [
        "building",
        "published",
        "superseded",
    ]


def test_date_without_fill_returns_no_rows(spark, odd_dir):
    assert (
        read_at_dates(
            TableFolder(spark, odd_dir), "human", {"miss": date(2000, 1, 1)}
        ).count()
        == 0
    )


def test_example_settings_match_defaults():
    settings = Settings.from_file(Path(__file__).parents[1] / "config" / "example.toml")
    assert settings == Settings(location=settings.location, landing=settings.landing)
    assert len(STANDARD_CUBE.groupings) * len(STANDARD_CUBE.populations) == 14


@pytest.mark.parametrize(
    "values",
    [{"keep_dayz": 1}, {"cube": {"bias": "height"}}, {"unknown_projects": "ignore"}],
)
def test_settings_reject_unknown_keys_and_values(values):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_mapping(values)
