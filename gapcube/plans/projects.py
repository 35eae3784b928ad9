"""Registering new projects and backfilling the cells that were stored before their project was known."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gapcube.model import PROJECT
from gapcube.operators.keyed import union_by_name, filter_new_rows
from gapcube.operators.projects import with_project
from gapcube.scratch import materialize_counting, release
from gapcube.sources.landing import Landing
from gapcube.sources.list_checks import validate_lists
from gapcube.sources.lists import PROJECT_COLUMNS, PROJECT_LIST, parse_project_list
from gapcube.sources.warehouse import Warehouse


def register_new_projects(warehouse: Warehouse, landing: Landing) -> tuple[int, int]:
    """Insert new projects from the list and backfill their cells. Returns (projects added, rows backfilled).

    Existing projects are unchanged, even if no longer listed. New ids continue from the current maximum, in list order.
    An invalid list fails the job before it writes anything. The backfill is driven by the stored data, so rerunning
    completes an interrupted run and is a no-op after a successful one.
    """
    validate_lists(landing, {PROJECT_LIST: PROJECT_COLUMNS.values()})
    table = warehouse.table("wiki_project")
    max_id = table.read().agg(F.max("project_id")).first()[0] or 0
    # The unpartitioned window runs in one task, but only over the new lines of a manually maintained list.
    row_number = F.row_number().over(Window.orderBy("line_no")).cast("bigint")
    unregistered = filter_new_rows(
        parse_project_list(landing.lines(PROJECT_LIST)), table.read(), ["code"]
    )
    new_projects, added_count = materialize_counting(
        unregistered.withColumn("project_id", row_number + max_id)
    )
    if added_count:
        table.replace(union_by_name([table.read(), new_projects]))
    release(new_projects)
    return added_count, backfill_project_ids(warehouse)


def backfill_project_ids(warehouse: Warehouse) -> int:
    """Backfill null project ids in long-form rows by project code, and return the number of rows updated.

    The codes come from the array-form dictionary, so this also works for fills that have been purged.
    """
    long_table = warehouse.table("cell_long")
    missing_ids = (
        long_table.read()
        .filter(f"property_id = {PROJECT.id} AND cell_value IS NULL")
        .drop("cell_value")
    )
    with_codes = missing_ids.join(
        warehouse.read("cell").select("aggregations_id", "sitelink"), "aggregations_id"
    )
    with_ids = with_project(
        with_codes, warehouse.read("wiki_project"), "project_id AS cell_value"
    )
    updates, updated_count = materialize_counting(with_ids.dropna(subset="cell_value"))
    if updated_count:
        long_table.upsert(updates)
    release(updates)
    return updated_count
