"""Compare each query that has reference SQL against that SQL on generated, edge-case and empty tables."""

import importlib
import inspect
import pkgutil
from functools import partial

import pytest

import gapcube.queries
from gapcube.session import run_concurrently
from tests.support import assert_matches_sql


def _discover_sql_queries():
    module_names = {
        module.name for module in pkgutil.iter_modules(gapcube.queries.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        statements = vars(importlib.import_module(f"gapcube.queries.{name}_sql"))
        for query_name, query in inspect.getmembers(
            importlib.import_module(f"gapcube.queries.{name}"), inspect.isfunction
        ):
            if query_name.upper() in statements:
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, small_dir, odd_dir, bare_dir, query, sql):
    def check_dataset(folder: str) -> None:
        assert_matches_sql(query(spark, folder), sql, folder)

    run_concurrently(
        spark,
        *(partial(check_dataset, folder) for folder in (small_dir, odd_dir, bare_dir)),
    )
