"""Purge the raw people data of expired fills. Metrics, labels, hierarchy edges and fill states are retained."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from gapcube.fills import Fill, ids_of
from gapcube.operators.keyed import union_by_name
from gapcube.plans.lifecycle import format_error
from gapcube.schemas import PEOPLE_TABLES
from gapcube.session import create_small_df
from gapcube.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 90
MAX_FILLS_PER_RUN = 5

_DELETED = "deleted"
_FREED = "freed"
_FILES_LEFT = "files left"


def purge_old_fills(
    warehouse: Warehouse,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    max_fills: int = MAX_FILLS_PER_RUN,
    dry_run: bool = False,
) -> list[Fill]:
    """Purge up to ``max_fills`` fills older than ``retention_days``, oldest first, and return them.

    Deleting a fill drops its partitions, so the cost does not depend on its size; the partition folders
    then appear in :meth:`Warehouse.unused_folders`. ``deleted_date`` is set only after all four tables
    are purged. Until then the fill remains eligible, and the next run completes the purge.
    """
    if retention_days < 0 or max_fills < 0:
        raise ValueError("keep_days and max_fills must not be negative")
    expired_fills = warehouse.fills().expired(as_of, retention_days)[:max_fills]
    if dry_run or not expired_fills:
        return expired_fills
    statuses: dict[Fill, dict[str, str]] = {}
    try:
        for fill in expired_fills:
            _delete_rows(warehouse, fill, statuses.setdefault(fill, {}))
    finally:
        updated_fills = [
            _with_purge_status(fill, status, as_of) for fill, status in statuses.items()
        ]
        warehouse.save_fills(*updated_fills)
    return updated_fills


def reclaim_space(warehouse: Warehouse) -> list[str]:
    """Clean up leftover data of purged fills and return the folders that this process is not allowed to delete.

    Deletes rows missed by an earlier purge, and files written by this process whether or not a table still
    references them. Files from earlier runs are never deleted; their folders are returned for a storage lifecycle
    policy to handle. Each fill's ``reclaim_status`` records the result per table; its other metadata is unchanged.
    The cleanup is based on what is on disk, so it is idempotent and a rerun completes an interrupted run.
    """
    purged_fills = [fill for fill in warehouse.fills() if fill.is_purged]
    statuses = {
        fill: dict(fill.detail.get("reclaim_status") or {}) for fill in purged_fills
    }
    remaining_folders = []
    try:
        for name in PEOPLE_TABLES:
            try:
                warehouse.erase_fills(name, ids_of(purged_fills))
            except Exception as error:
                for status in statuses.values():
                    status[name] = format_error(error)
                raise
            folders = warehouse.table(name).folders()
            for fill, status in statuses.items():
                status[name] = _FILES_LEFT if fill.fill_id in folders else _FREED
                remaining_folders += folders.get(fill.fill_id, [])
    finally:
        changed = {
            fill: status
            for fill, status in statuses.items()
            if status != fill.detail.get("reclaim_status")
        }
        if changed:
            warehouse.save_fills(
                *(
                    fill.with_detail(reclaim_status=status)
                    for fill, status in changed.items()
                )
            )
    return sorted(remaining_folders)


def rows_on_disk(warehouse: Warehouse) -> DataFrame:
    """Count ``stored_rows`` per ``fill_id`` and ``table_name`` in all people table files, including orphaned ones."""
    dfs = [create_small_df(warehouse.spark, [], "fill_id bigint, table_name string")]
    for name in PEOPLE_TABLES:
        table = warehouse.table(name)
        if folders := [
            folder
            for fill_folders in table.folders().values()
            for folder in fill_folders
        ]:
            # Partition discovery takes fill_id from the folder name, so only the Parquet footers are decoded.
            # ignoreInvalidPartitionPaths allows partitions under different parent folders, which rewrites and
            # interrupted writes leave behind.
            reader = warehouse.spark.read.options(
                basePath=table.folder, ignoreInvalidPartitionPaths=True
            )
            table_df = reader.schema("fill_id bigint").parquet(*folders)
            dfs.append(table_df.selectExpr("fill_id", f"'{name}' AS table_name"))
    return (
        union_by_name(dfs)
        .groupBy("fill_id", "table_name")
        .count()
        .withColumnRenamed("count", "stored_rows")
    )


def _delete_rows(warehouse: Warehouse, fill: Fill, status: dict[str, str]) -> None:
    for name in PEOPLE_TABLES:
        try:
            warehouse.table(name).delete_fill(fill.fill_id)
        except Exception as error:
            status[name] = format_error(error)
            raise
        status[name] = _DELETED
    log.info("purged fill %d of %s", fill.fill_id, fill.dump_date)


def _with_purge_status(fill: Fill, status: dict[str, str], as_of: date) -> Fill:
    fill = fill.with_detail(deletion_status=status)
    is_fully_purged = all(status.get(name) == _DELETED for name in PEOPLE_TABLES)
    return fill.with_detail(deleted_date=as_of.isoformat()) if is_fully_purged else fill
