"""Seed a warehouse from manually maintained lists instead of a dump."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gapcube.errors import FillError, InputError
from gapcube.fills import Fill, ids_of
from gapcube.plans.ingest import store_in_fills
from gapcube.plans.lifecycle import create_fill
from gapcube.session import run_concurrently
from gapcube.sources.lists import parse_snapshot_list
from gapcube.sources.warehouse import Warehouse

JOB_NAME = "seed"


class SeedList(NamedTuple):
    """The ``lines`` of a tab-separated list and a ``columns`` mapping from table column to header name."""

    lines: DataFrame
    columns: Mapping[str, str]


def seed_from_lists(
    warehouse: Warehouse, lists: Mapping[str, SeedList], first_date: date, weeks: int
) -> list[Fill]:
    """Publish ``weeks`` weekly fills, each containing the data in ``lists``, which is keyed by table name.

    Lists that are empty or missing a column are reported in a single error before anything is written. The fills
    are published together after the last write, and a rerun resumes the same fills. Raises ``FillError`` if the
    warehouse contains any other fill.
    """
    table_dfs, errors = {}, []
    for name, seed_list in lists.items():
        try:
            table_dfs[name] = parse_snapshot_list(
                seed_list.lines, name, seed_list.columns
            )
        except InputError as error:
            errors.append(f"{name}: {error}")
    if errors:
        raise InputError("; ".join(errors))
    dates = [first_date + timedelta(weeks=week) for week in range(weeks)]
    seed_fills = {
        fill.dump_date: fill
        for fill in warehouse.fills()
        if fill.opened_by == JOB_NAME and fill.dump_date in dates
    }
    if other_fill_ids := sorted(
        set(ids_of(warehouse.fills())) - set(ids_of(seed_fills.values()))
    ):
        raise FillError(
            f"{warehouse.database} already holds the fills {other_fill_ids}"
        )
    fills = [
        seed_fills.get(dump_date) or create_fill(warehouse, dump_date, JOB_NAME)
        for dump_date in dates
    ]
    write_tasks = (
        partial(store_in_fills, warehouse, name, df, ids_of(fills))
        for name, df in table_dfs.items()
    )
    run_concurrently(warehouse.spark, *write_tasks)
    published_fills = [fill.with_detail(active=True) for fill in fills]
    warehouse.save_fills(*published_fills)
    return published_fills
