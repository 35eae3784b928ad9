"""Jobs that maintain entity labels, the project list and the label catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import CITIZENSHIP
from gapcube.operators.keyed import first_per_key, last_per_key, upsert
from gapcube.operators.labels import LABEL_KEY, deduplicate_labels, get_value_labels
from gapcube.plans.projects import backfill_project_ids
from gapcube.schemas import SCHEMAS
from gapcube.session import run_concurrently
from gapcube.sources.exports import write_json_map
from gapcube.sources.landing import Landing
from gapcube.sources.list_checks import validate_lists
from gapcube.sources.lists import (
    CATALOG_HEADERS,
    PROJECT_LIST,
    label_catalog,
    parse_label_list,
    parse_project_list,
)
from gapcube.sources.tables import Tables
from gapcube.sources.warehouse import Warehouse


def append_labels(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Insert labels for new keys only. Duplicates within the batch resolve to the lowest ``load_seq``."""
    warehouse.table("entity_label").insert_missing(deduplicate_labels(delivery))


def correct_labels(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Upsert the correction with the highest ``load_seq`` per key. Existing keys only have their text updated.

    The merged table is written once, so later reads are plain scans. Readers see either the old or the new table.
    """
    table = warehouse.table("entity_label")
    updates = last_per_key(corrections, LABEL_KEY, ["load_seq"])
    table.replace(upsert(table.read(), updates, LABEL_KEY, ["label_text"]))


def load_label_list(
    warehouse: Warehouse, lines: DataFrame, correct: bool = False
) -> None:
    """Load a manually maintained list of ``id``, ``label`` and ``lang``.

    Existing labels are updated only if ``correct`` is set.
    """
    max_seq = warehouse.read("entity_label").agg(F.max("load_seq")).first()[0] or 0
    batch = parse_label_list(lines).withColumn("load_seq", F.col("load_seq") + max_seq)
    (correct_labels if correct else append_labels)(
        warehouse, SCHEMAS["entity_label"].conform(batch)
    )


def refresh_catalog(warehouse: Warehouse, landing: Landing) -> None:
    """Overwrite ``wiki_project`` and ``label_catalog`` with the current contents of the manually maintained lists.

    Projects that are still listed keep their ids, since stored long-form cells reference them. If a list is missing,
    is empty or lacks a column, the job fails before writing anything.
    """
    validate_lists(landing, CATALOG_HEADERS)
    existing_ids = (
        warehouse.read("wiki_project")
        .groupBy("code")
        .agg(F.min("project_id").alias("known_id"))
    )
    listed_projects = parse_project_list(landing.lines(PROJECT_LIST)).join(
        existing_ids, "code", "left"
    )
    projects = listed_projects.withColumn(
        "project_id", F.coalesce("known_id", "project_id")
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table("wiki_project").replace, projects),
        partial(warehouse.table("label_catalog").replace, label_catalog(landing)),
    )
    backfill_project_ids(warehouse)


def export_maps(tables: Tables, folder: str, lang: str = "en") -> dict[str, str]:
    """Write the front end's lookup maps to a folder and return their paths, keyed by map name.

    'project' maps every project code to its label, and 'country' maps every labelled country id in use to its label.
    """
    maps = {
        "project": first_per_key(
            tables.read("wiki_project"), ["code"], ["project_id"]
        ).select("code", "label_text"),
        "country": get_value_labels(tables, CITIZENSHIP, [lang]),
    }
    paths = {name: f"{folder}/{name}" for name in maps}
    run_concurrently(
        tables.spark,
        *(
            partial(write_json_map, entries, paths[name])
            for name, entries in maps.items()
        ),
    )
    return paths
