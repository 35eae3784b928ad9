"""Test validation of manually maintained lists and project registration. The invalid lists are synthetic."""

from datetime import UTC, date, datetime

import pytest

from gapcube import Warehouse
from gapcube.cli import main
from gapcube.errors import InputError
from gapcube.plans import projects
from gapcube.queries import cells, jobs, labels
from gapcube.schemas import SCHEMAS
from gapcube.sources.landing import TableLanding
from gapcube.sources.list_checks import get_list_status
from gapcube.sources.lists import CATALOG_HEADERS, PROJECT_LIST
from tests.support import collect_sorted, write_landing

LISTS = {
    "lists/ok.tsv": ["b\textra\ta\tb", "", "1", "1"],
    "lists/header_only.tsv": ["a\tb"],
    "lists/empty.tsv": [],
    "other/headerless.tsv": ["1\t2", "a\tb"],
    "other/padded.tsv": ["a \tb"],
}
EXPECTED_STATES = [
    ("lists/absent.tsv", "absent", ["a", "b"], 0),
    ("lists/empty.tsv", "empty", ["a", "b"], 0),
    ("lists/header_only.tsv", "ok", [], 0),
    ("lists/ok.tsv", "ok", [], 3),
    ("other/headerless.tsv", "bad_header", ["a", "b"], 1),
    ("other/padded.tsv", "bad_header", ["a"], 0),
]
PROJECTS = [
    "label\tcode\ttype\turl",
    "Unused\tz",
    "Renamed\tknown",
    "New\tnew\tnews\tu",
    "Later\tnew",
    "No code",
]


def list_table_files(warehouse: Warehouse) -> dict[str, list[str]]:
    return {
        name: sorted(warehouse.read(name).inputFiles())
        for name, schema in SCHEMAS.items()
        if not schema.per_fill
    }


def test_list_status_detects_each_state_for_folder_and_table_landings(
    spark, make_tables, tmp_path
):
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    tables = make_tables(
        file_listing=[
            *((path, True, timestamp) for path in LISTS),
            ("lists/absent.tsv", False, timestamp),
        ],
        file_line=[("lists/absent.tsv", 1, "a\tb")]
        + [
            (path, 5 * index - 7, text)
            for path, lines in LISTS.items()
            for index, text in enumerate(lines)
        ][::-1],
    )
    for landing in (write_landing(spark, tmp_path, LISTS), TableLanding(tables)):
        assert (
            collect_sorted(
                get_list_status(
                    landing, {path: ["b", "a", "b"] for path, *_ in EXPECTED_STATES}
                )
            )
            == EXPECTED_STATES
        )
        assert (
            collect_sorted(get_list_status(landing, {"lists/absent.tsv": "ab"}))
            == EXPECTED_STATES[:1]
        )
        assert get_list_status(landing, {}).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        labels.load_project_tsv,
        labels.refresh_label_catalog,
        jobs.load_tsv_into_snapshots,
        cells.adopt_new_projects,
    ],
)
def test_query_fails_when_project_list_is_missing(spark, make_tables, query):
    other_headers = [
        (path, 1, "\t".join(columns))
        for path, columns in CATALOG_HEADERS.items()
        if path != PROJECT_LIST
    ]
    with pytest.raises(InputError, match="absent"):
        query(spark, make_tables(file_line=other_headers).folder)


def test_project_ids_start_at_one(spark, warehouse, tmp_path):
    assert projects.register_new_projects(
        warehouse, write_landing(spark, tmp_path, {PROJECT_LIST: PROJECTS})
    ) == (3, 0)
    assert collect_sorted(warehouse.read("wiki_project"), "project_id", "code") == [
        (1, "z"),
        (2, "known"),
        (3, "new"),
    ]
