"""Test reclaiming disk space from purged fills."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from gapcube import Warehouse
from gapcube.plans.retention import reclaim_space, rows_on_disk
from gapcube.schemas import PEOPLE_TABLES
from gapcube.sources.warehouse import SNAPSHOT_TABLES
from tests.support import (
    make_fill_row,
    reopen_warehouse,
    collect_sorted,
    stopping_at,
    write_rows,
)


@pytest.fixture
def littered(make_tables, warehouse) -> Warehouse:
    """Return a warehouse where purged fill 1 still has rows in live, replaced and aborted-write directories."""
    purged_fill_row = make_fill_row(
        1, "2020-01-01", active=True, deleted_date="2020-06-01"
    )
    source = make_tables(
        fills=[purged_fill_row, make_fill_row(11, "2024-01-01", active=None)],
        human=[(1, 1, 701, None, None, 0), (11, 1, 701, None, None, 0)],
        human_country=[(1, 1, 30), (11, 1, 30)],
        occupation_parent=[(1, 50, 60)],
    )
    for name in SNAPSHOT_TABLES:
        warehouse.table(name).insert_missing(source.read(name), [1, 11])
    warehouse.copy_fills(source, ["human"], [1])
    warehouse.save_fills(*source.fills())
    uncommitted_file = (
        get_warehouse_root(warehouse)
        / "human_country/_temporary/7/task_1_0001_m_000000/fill_id=1/part-0.parquet"
    )
    write_rows(uncommitted_file, "human_country", [(1, 2, 30), (1, 3, 30)])
    return warehouse


def get_warehouse_root(warehouse: Warehouse) -> Path:
    return Path(urlparse(warehouse.location).path)


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(get_warehouse_root(warehouse).rglob("*.parquet"))


def test_reclaim_deletes_all_purged_fill_files_after_interruption(littered):
    retained_counts = [(11, "human", 1), (11, "human_country", 1)]
    assert collect_sorted(rows_on_disk(littered)) == [
        (1, "human", 2),
        (1, "human_country", 3),
        *retained_counts,
    ]
    fills_before = list(littered.fills())
    with stopping_at(littered.table("human_country"), "delete_fill"):
        reclaim_space(littered)
    status = reopen_warehouse(littered).fills()[1].detail["reclaim_status"]
    assert status == {"human": "freed", "human_country": "Stopped: delete_fill"}
    assert (
        reclaim_space(littered) == []
        and collect_sorted(rows_on_disk(littered)) == retained_counts
    )
    reclaimed_fill = fills_before[0].with_detail(
        reclaim_status=dict.fromkeys(PEOPLE_TABLES, "freed")
    )
    assert list(reopen_warehouse(littered).fills()) == [reclaimed_fill, fills_before[1]]
    assert collect_sorted(littered.read("occupation_parent")) == [(1, 50, 60)]
    remaining_files = list_parquet_files(littered)
    assert (
        reclaim_space(littered) == []
        and list_parquet_files(littered) == remaining_files
    )


def test_reclaim_reports_but_keeps_files_from_previous_run(littered):
    existing_files = list_parquet_files(littered)
    reopened = reopen_warehouse(littered)
    leftover_dirs = reclaim_space(reopened)
    assert existing_files <= list_parquet_files(reopened) and collect_sorted(
        reopened.read("human"), "fill_id"
    ) == [(11,)]
    stale_dirs = {
        file.parent
        for file in existing_files
        if "fill_id=1" in file.parts and "occupation_parent" not in file.parts
    }
    assert len(stale_dirs) == 4 and stale_dirs <= {
        Path(urlparse(folder).path) for folder in leftover_dirs
    }
    assert reopened.fills()[1].detail["reclaim_status"]["human"] == "files left"


def test_rows_on_disk_scans_each_table_once_without_parsing_paths(littered, capsys):
    rows_on_disk(littered).explain("formatted")
    plan = capsys.readouterr().out
    assert "file_path" not in plan and plan.count("ReadSchema") == len(PEOPLE_TABLES)


def test_rows_on_disk_attributes_rows_by_partition_directory(warehouse):
    # Synthetic orphaned data: duplicates, nulls, a mismatched fill_id, an empty file and an empty directory.
    table_dir = get_warehouse_root(warehouse) / "human_sitelink"
    large_fill_id = 2**40
    rows_by_folder = {
        "fill_id=1": [(1, 5, "a"), (1, 5, "a"), (None, None, None)],
        "rewrite_0/fill_id=1": [(2, 5, "a")],
        "rewrite_0/fill_id=-3": [(-3, 5, "a")],
        "rewrite_0/fill_id=4": [],
        f"_temporary/7/_temporary/attempt_1_0001_m_000000_0/fill_id={large_fill_id}": [
            (large_fill_id, 5, None)
        ],
    }
    for folder, rows in rows_by_folder.items():
        write_rows(table_dir / folder / "part-0.parquet", "human_sitelink", rows)
    (get_warehouse_root(warehouse) / "human/fill_id=1").mkdir(parents=True)
    assert collect_sorted(rows_on_disk(warehouse), "fill_id", "stored_rows") == [
        (-3, 1),
        (1, 4),
        (large_fill_id, 1),
    ]
