"""The warehouse: a catalog database that stores the snapshots, their metrics and the lookup tables."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapcube.errors import FillError
from gapcube.fills import Fill, ids_of
from gapcube.functions.text import to_sql_literal
from gapcube.operators.keyed import union_by_name
from gapcube.operators.labels import deduplicate_labels
from gapcube.schemas import PEOPLE_TABLES, SCHEMAS, TableSchema
from gapcube.scratch import RUN_NAME, ScratchFolder, path_exists, unique_name
from gapcube.session import run_concurrently, create_small_df
from gapcube.sources.catalog import FillTable, PartitionedTable, PlainTable
from gapcube.sources.tables import Tables

SNAPSHOT_TABLES = (*PEOPLE_TABLES, "occupation_parent")

# Input tables stored in the warehouse. The remaining inputs describe external files and feeds.
STORED_INPUTS = (*SNAPSHOT_TABLES, "wiki_project", "entity_label", "fills")


class Warehouse(Tables):
    """Writable tables in one catalog database, which is created at ``location`` if it does not exist.

    ``buckets`` is the bucket count for new people and bridge tables, which are bucketed by person.

    If ``base`` is given, the warehouse is a writable overlay: it exposes the base rows without copying them and
    never modifies the base. Deletions of base rows are tracked only for the lifetime of this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        buckets: int = 0,
        base: Tables | None = None,
    ):
        super().__init__(spark)
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a plain database name")
        self.database = database
        self.buckets = buckets
        self._base = base
        self._tables: dict[str, FillTable | PlainTable] = {}
        self._own_folder: ScratchFolder | None = None
        self._lock = threading.Lock()
        location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}")
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, base: Tables | None = None) -> Warehouse:
        """Create a warehouse in the shared scratch folder."""
        folder = ScratchFolder(spark, "warehouse")
        warehouse = cls(spark, unique_name(RUN_NAME), folder.path, base=base)
        warehouse._own_folder = folder
        return warehouse

    @classmethod
    def working_copy(cls, source: Tables) -> Warehouse:
        """Create a scratch warehouse on top of ``source``, for running jobs without modifying it."""
        return cls.scratch(source.spark, source)

    def table(self, name: str) -> FillTable | PlainTable:
        """Return a writable handle to the named table."""
        with self._lock:
            if name not in self._tables:
                factory = (
                    partial(FillTable, buckets=self.buckets)
                    if SCHEMAS[name].per_fill
                    else PlainTable
                )
                self._tables[name] = factory(
                    self.spark, *self._place(name), SCHEMAS[name], self._base_rows(name)
                )
            return self._tables[name]

    def extra_table(
        self, name: str, schema: TableSchema, partition: str | None = None
    ) -> PlainTable | PartitionedTable:
        """Return a handle to a keyed table outside the standard set, such as a streaming job's output table."""
        factory = (
            partial(PartitionedTable, partition=partition) if partition else PlainTable
        )
        return factory(self.spark, *self._place(name), schema)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save_fills(self, *updates: Fill) -> None:
        """Upsert fills atomically, so that readers never see a partial switch from one fill to another."""
        new_fill_ids = set(ids_of(updates)) - set(ids_of(self.fills()))
        if new_fill_ids and self._base is not None:
            # A new fill starts out empty, so loads into it can skip looking up existing keys in the base.
            for name in SNAPSHOT_TABLES:
                self.table(name).release_base(new_fill_ids)
        fills = self.fills().updated(updates)
        self.table("fills").replace(
            create_small_df(self.spark, list(map(astuple, fills)), SCHEMAS["fills"].ddl)
        )
        self._fills = fills

    def copy_fills(
        self, source: Tables, table_names: Sequence[str], fill_ids: Sequence[int]
    ) -> None:
        """Physically copy the given fills from ``source`` into the named tables."""
        selected = source.at(fill_ids)
        writes = (
            partial(self.table(name).replace_partitions, selected.read(name), fill_ids)
            for name in table_names
        )
        run_concurrently(self.spark, *writes)

    def erase_fills(self, name: str, fill_ids: Sequence[int]) -> None:
        """Delete fills from a table. If this object owns the warehouse folder, also delete all their data files."""
        table = self.table(name)
        for fill_id in fill_ids:
            table.delete_fill(fill_id)
        if self._own_folder:
            self._own_folder.remove_partitions(
                name, set(map(table.folder_name, fill_ids))
            )

    def import_tables(self, source: Tables) -> None:
        """Seed a new warehouse with all data from ``source``. The fills are registered last."""
        if ids_of(self.fills()):
            raise FillError(f"{self.database} already holds fills")
        self.copy_fills(source, SNAPSHOT_TABLES, ids_of(source.fills()))
        self.table("wiki_project").replace(source.read("wiki_project"))
        self.table("entity_label").replace(
            deduplicate_labels(source.read("entity_label"))
        )
        self.save_fills(*source.fills())

    def unused_folders(self) -> DataFrame:
        """List the path (``folder``) and size (``bytes``) of each folder the standard tables no longer reference.

        Most belong to purged fills. They are safe to delete while no job is running.
        """
        existing_tables = [
            self.table(name)
            for name in SCHEMAS
            if path_exists(self.spark, self._place(name)[1])
        ]
        empty_df = create_small_df(self.spark, [], "folder string, bytes bigint")
        return union_by_name(
            [empty_df, *(table.unused_folders() for table in existing_tables)]
        )

    def _place(self, name: str) -> tuple[str, str]:
        """Return a table's qualified name and storage path."""
        return f"{self.database}.{name}", f"{self.location}/{name}"

    def _base_rows(self, name: str) -> DataFrame | None:
        if self._base is None or name not in STORED_INPUTS:
            return None
        df = self._base.read(name)
        return deduplicate_labels(df) if name == "entity_label" else df
