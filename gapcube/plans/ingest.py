"""Loading files into a fill. Loads are idempotent: only missing keys are inserted, so a rerun completes a partial load."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapcube.errors import FillError
from gapcube.fills import Fill, FillState
from gapcube.model import BRIDGED_PROPERTIES
from gapcube.operators.keyed import first_per_key, union_by_name
from gapcube.operators.people import to_bridge_rows
from gapcube.plans.lifecycle import create_fill, run_stages
from gapcube.schemas import SCHEMAS
from gapcube.scratch import materialize
from gapcube.session import run_concurrently, create_small_df
from gapcube.sources.landing import Landing, parsed_folder
from gapcube.sources.lists import parse_snapshot_list
from gapcube.sources.snapshot_files import (
    FILE_NAMES,
    LABEL_LANG,
    LABELS,
    LAYOUTS,
    FileLayout,
    parse_lines,
    get_rejected_lines,
)
from gapcube.sources.warehouse import Warehouse

# Each fill gets its own range of label sequence numbers, so that ``load_seq`` follows fill order.
LABELS_PER_FILL = 1 << 40


class FileLoadReport(NamedTuple):
    """Line counts for one file load. The last four counts sum to ``line_count``."""

    file_name: str
    line_count: int
    rejected: int
    repeated: int
    already_stored: int
    loaded: int


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    dump_date: date | None = None,
    subset: str | None = None,
    reuse: Sequence[FillState] = (FillState.BUILDING,),
) -> Fill:
    """Load the folder for a dump date (the latest by default) into a fill.

    Uses the date's existing fill if it is in one of the ``reuse`` states, and creates a new one otherwise.
    Nothing is written unless all six files are present.
    """
    detection_type = "latest" if dump_date is None else "explicit"
    dump_date = dump_date or landing.newest_parsed_date()
    folder = parsed_folder(dump_date, subset)
    landing.require_complete(folder)
    fill = warehouse.fills().dumps().on_date(dump_date, *reuse)
    if fill and fill.is_purged:
        raise FillError(
            f"fill {fill.fill_id} has been purged; load its date as a new version instead"
        )
    fill = fill or create_fill(
        warehouse, dump_date, "ingest", detection_type=detection_type
    )
    load = partial(load_folder, warehouse, landing, folder, fill.fill_id)
    return run_stages(warehouse, fill.fill_id, {"load": load}, extant_csvs=FILE_NAMES)


def resume(
    warehouse: Warehouse, landing: Landing, dump_date: date | None = None
) -> Fill:
    """Load any missing rows from a date's folder into its building fill, falling back to its published fill."""
    return ingest(
        warehouse, landing, dump_date, reuse=(FillState.BUILDING, FillState.PUBLISHED)
    )


def load_folder(
    warehouse: Warehouse, landing: Landing, folder: str, fill_id: int
) -> None:
    """Load the six files concurrently and quarantine rejected lines. Reruns keep the original ``load_report``."""
    spark = warehouse.spark
    reads = (
        partial(landing.lines, f"{folder}/{layout.file_name}") for layout in LAYOUTS
    )
    files = dict(zip(LAYOUTS, run_concurrently(spark, *reads), strict=True))

    def quarantine() -> None:
        rejected = union_by_name(
            get_rejected_lines(lines, layout) for layout, lines in files.items()
        )
        warehouse.table("rejected_line").insert_missing(
            rejected.withColumn("fill_id", F.lit(fill_id)), [fill_id]
        )

    loads = (
        partial(_load_file, warehouse, fill_id, layout, lines)
        for layout, lines in files.items()
    )
    *reports, _ = run_concurrently(spark, *loads, quarantine)
    report_df = create_small_df(
        spark,
        [(fill_id, folder, *report) for report in reports],
        SCHEMAS["load_report"].ddl,
    )
    warehouse.table("load_report").insert_missing(report_df, [fill_id])


def _load_file(
    warehouse: Warehouse, fill_id: int, layout: FileLayout, lines: DataFrame
) -> FileLoadReport:
    """Insert one file's missing rows and collect its line counts in the same pass.

    Rejected lines are deduplicated into a single group with a null key. All counts can therefore be taken
    after the shuffle, where the ``lines`` column holds the number of input lines each row represents.
    """
    fields = (f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in layout.fields)
    parsed = parse_lines(lines, layout).selectExpr("line_no", *fields)
    rows = first_per_key(parsed, layout.key, ["line_no"], copies="lines").selectExpr(
        "*", f"{fill_id:d}L AS fill_id", f"{layout.key[0]} IS NOT NULL AS is_sound"
    )
    table = warehouse.table(layout.table)
    if layout == LABELS:
        seq_offset = LABELS_PER_FILL * sum(
            fill.fill_id <= fill_id for fill in warehouse.fills()
        )
        rows = _flag_existing_labels(
            rows.withColumn("load_seq", F.col("line_no") + seq_offset), table.read()
        )
    else:
        rows = table.by_bucket(
            _flag_existing_keys(rows, table.open_for_append([fill_id]), layout.key)
        )
    # Do not shuffle after this point: task metrics are counted exactly once only in the write stage.
    observation = Observation()
    observed = rows.observe(
        observation,
        F.expr("coalesce(sum(lines), 0) AS line_count"),
        F.expr("coalesce(sum(IF(is_sound, 0, lines)), 0) AS rejected"),
        F.expr("coalesce(sum(IF(is_sound, lines - 1, 0)), 0) AS repeated"),
        F.expr("count_if(stored_by_another) AS already_stored"),
        F.expr("count_if(is_sound AND NOT stored_by_another) AS loaded"),
    )
    table.append(observed.filter("is_sound AND stored IS NULL"))
    return FileLoadReport(layout.file_name, **observation.get)


def _flag_existing_keys(
    rows: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Flag existing keys as ``stored``. They come from an earlier attempt at this load, so they count as loaded."""
    existing_keys = existing.selectExpr(*key, "true AS stored").distinct()
    return rows.join(existing_keys, key, "left").withColumn(
        "stored_by_another", F.lit(False)
    )


def _flag_existing_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag entities that already have a ``stored`` label, and whether it came from another line or fill."""
    existing = labels.filter(F.col("lang") == LABEL_LANG).selectExpr(
        "qid", "struct(fill_id, load_seq) AS stored"
    )
    return (
        rows.selectExpr("*", f"'{LABEL_LANG}' AS lang")
        .join(existing, "qid", "left")
        .withColumn(
            "stored_by_another",
            F.expr("coalesce(stored != struct(fill_id, load_seq), false)"),
        )
    )


def load_list(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    columns: Mapping[str, str],
    fill_ids: Sequence[int],
) -> None:
    """Load a manually maintained list into each of the fills. ``columns`` maps table columns to header names."""
    store_in_fills(
        warehouse, table, parse_snapshot_list(lines, table, columns), fill_ids
    )


def store_in_fills(
    warehouse: Warehouse, table: str, rows: DataFrame, fill_ids: Sequence[int]
) -> None:
    """Insert the same rows, one per key, into each of the fills, skipping keys that already exist."""
    fill_id_col = F.explode(F.lit(list(fill_ids)).cast("array<bigint>"))
    warehouse.table(table).insert_missing(
        rows.withColumn("fill_id", fill_id_col), fill_ids
    )


def write_profiles(warehouse: Warehouse, profiles: DataFrame, fill_id: int) -> None:
    """Write profiles to a fill's ``human`` table, and each array column present to its bridge table."""
    profiles = materialize(profiles.withColumn("fill_id", F.lit(fill_id)))
    tables = {
        prop.bridge: to_bridge_rows(profiles, prop)
        for prop in BRIDGED_PROPERTIES
        if prop.list_column in profiles.columns
    }
    tables["human"] = profiles
    writes = (
        partial(warehouse.table(name).insert_missing, rows, [fill_id])
        for name, rows in tables.items()
    )
    run_concurrently(warehouse.spark, *writes)
