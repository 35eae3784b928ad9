"""Test helpers for building small inputs, injecting job failures, and comparing results."""

import json
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from gapcube import Warehouse
from gapcube.schemas import INPUT_TABLES
from gapcube.session import create_small_df
from gapcube.sources.landing import FolderLanding

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: str, rows) -> None:
    columns = {
        name: dtype
        for name, dtype in INPUT_TABLES[table].columns.items()
        if name != "superclass"
    }
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    assert rows_by_table.keys() <= INPUT_TABLES.keys()
    for table in INPUT_TABLES:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def make_fill_row(fill_id: int, day: str, **detail):
    return fill_id, date.fromisoformat(day), 1, json.dumps(detail)


def lines_of(spark, path: str, lines):
    rows = [
        (path, line_number, text) for line_number, text in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, INPUT_TABLES["file_line"].ddl)


def write_landing(spark, root: Path, files: dict[str, list[str]]) -> FolderLanding:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return FolderLanding(spark, str(root))


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new Warehouse on the same database with no cached state, simulating a later run."""
    return Warehouse(warehouse.spark, warehouse.database)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(target, method: str, error=Stopped):
    """Patch a method to raise ``Stopped`` and assert that the enclosed block raises ``error``."""

    def raise_stopped(*args, **kwargs):
        raise Stopped(method)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(target, method, raise_stopped)
        yield


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(sql, folder))


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result.

    Doubles are compared with a tolerance to allow for accumulated floating-point error.
    """
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert actual.num_rows == expected.num_rows, folder
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ), folder


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )
