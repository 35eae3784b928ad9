import os
from pathlib import Path

import pytest

from gapcube import TableFolder, Warehouse
from gapcube.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Hour and day boundaries here differ from UTC, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("gapcube-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> str:
    """Write a dataset whose fills and files are all empty, except for the TSV headers."""
    tables = generate_edge_case_tables()
    headers = {
        line[0]: line
        for line in sorted(tables["file_line"], reverse=True)
        if line[0].endswith(".tsv")
    }
    minimal = {
        "fills": tables["fills"],
        "file_listing": tables["file_listing"],
        "file_line": list(headers.values()),
    }
    return write_tables(tmp_path_factory.mktemp("bare"), **minimal)


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds a ``TableFolder`` from rows keyed by table name. Other tables are empty."""
    return lambda **rows_by_table: TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` so that a table of 1,000 rows counts as large."""
    monkeypatch.setattr("gapcube.sizing.ROWS_PER_TASK", 100)
    return 100
