"""Keyed writes to plain Parquet tables in the Spark catalog.

Parquet tables do not support ``MERGE`` or ``DELETE``, so each change is either an anti join followed by an append, or
a rewrite to a new folder followed by an update of the table or partition location. Every read is a plain scan,
including reads from SQL. A table supports only one writer at a time.

The tables are external: dropping a partition or changing a location removes rows from the table but leaves the files.
A table instance only deletes folders that it wrote itself, so a misconfiguration cannot destroy data from an earlier
run. :meth:`CatalogTable.unused_folders` lists the remaining unreferenced folders.

A table accepts optional ``base`` rows, which are treated as already stored but are read in place. This gives
copy-on-write behavior: a working copy of a large dataset costs nothing until it is modified.
"""

from __future__ import annotations

import secrets
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.errors import IntegrityError
from gapcube.functions.text import to_sql_literal
from gapcube.operators.keyed import overwrite_by_key, filter_new_rows
from gapcube.schemas import TableSchema
from gapcube.scratch import (
    OwnedFolders,
    list_partition_folders,
    path_exists,
    unique_name,
)


@dataclass(eq=False)
class CatalogTable(ABC):
    """An external table called ``name``, stored under ``folder`` and created on first use."""

    spark: SparkSession
    name: str
    folder: str
    schema: TableSchema
    base: DataFrame | None = None

    def __post_init__(self) -> None:
        self._own = OwnedFolders(self.spark)

    def read(self) -> DataFrame:
        table_df = self.spark.table(self._table).selectExpr(*self.schema.columns)
        return table_df if self.base is None else table_df.unionByName(self.base)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new, without a shuffle."""
        # Hadoop commits all task output found under a job's attempt ID. Using a fresh ID prevents
        # this write from committing completed tasks left behind by a killed process.
        self._alter(
            f"SET SERDEPROPERTIES ('mapreduce.job.application.attempt.id' = '{secrets.randbits(30) + 1}')"
        )
        self._for_writing(df).write.insertInto(self._table)

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key and is evaluated twice."""

    def discard_replaced(self, keep: int) -> None:
        """Delete superseded versions written by this instance, except the last ``keep``, which may have readers."""
        self._own.trim(keep + 1)

    def unused_folders(self) -> DataFrame:
        """Return the ``folder`` and ``bytes`` of data that was dropped, replaced or never registered."""
        folder_sql = "regexp_replace(_metadata.file_path, '/[^/]*$', '')"
        # The two listings may format the table location differently, so compare relative paths only.
        relative_path_sql = f"substring_index({folder_sql}, '/{self.folder.rpartition('/')[2]}/', -1) AS relative"
        files = self.spark.read.load(
            self.folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        folder_sizes = files.groupBy(
            F.expr(f"{folder_sql} AS folder"), F.expr(relative_path_sql)
        ).agg(F.sum("length").alias("bytes"))
        active_folders = (
            self.spark.table(self._table).selectExpr(relative_path_sql).distinct()
        )
        return folder_sizes.join(active_folders, "relative", "left_anti").drop(
            "relative"
        )

    @cached_property
    def _table(self) -> str:
        if not self.spark.catalog.tableExists(self.name):
            if path_exists(self.spark, self.folder):
                raise IntegrityError(
                    f"{self.folder} exists, but this session's catalog has no table {self.name}"
                )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.ddl}) USING parquet {self._layout()}"
            )
        return self.name

    @abstractmethod
    def _layout(self) -> str:
        """Return the ``CREATE TABLE`` clauses for the storage layout and location."""

    def _for_writing(self, df: DataFrame) -> DataFrame:
        return self.schema.conform(df)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._table} {clause}")


@dataclass(eq=False)
class PlainTable(CatalogTable):
    """An unpartitioned table with one row per key."""

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must have one row per key."""
        self.append(filter_new_rows(df, self.read(), self.schema.key))

    def upsert(self, df: DataFrame) -> None:
        self.replace(overwrite_by_key(self.read(), df, self.schema.key))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from its current contents."""
        table = self._table
        folder = f"{self.folder}/{unique_name('rewrite')}"
        self._for_writing(df).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {to_sql_literal(folder)}")
        self._own.add(table, folder)
        self.base = None

    def _layout(self) -> str:
        return f"LOCATION {to_sql_literal(f'{self.folder}/initial')}"


@dataclass(eq=False)
class PartitionedTable(CatalogTable):
    """A table partitioned by the integer column ``partition``, whose value never changes for a given key."""

    partition: str = "fill_id"

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, reading and rewriting only the affected partitions."""
        if affected_partitions := sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        ):
            self.replace_partitions(
                overwrite_by_key(
                    self.read().filter(self._within(affected_partitions)),
                    df,
                    self.schema.key,
                ),
                affected_partitions,
            )

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from their current contents.

        The rows are written to a new folder before each partition's location is updated, so a failure at
        any point leaves every partition with either its old rows or its new ones.
        """
        self._register(partition_values)
        folder = f"{self.folder}/{unique_name('rewrite')}"
        staging_table = unique_name(self.name)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self._table} LOCATION {to_sql_literal(folder)}"
        )
        try:
            self._for_writing(self.by_bucket(df)).write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        for value in partition_values:
            location = f"{folder}/{self.folder_name(value)}"
            self._alter(
                f"{self._clause(value)} SET LOCATION {to_sql_literal(location)}"
            )
            self._own.add(value, location)
        self.release_base(partition_values)

    def release_base(self, partition_values: Iterable[int]) -> None:
        """Exclude the given partitions from ``base``, so that those rows are no longer treated as stored."""
        if self.base is not None:
            self.base = self.base.filter(~self._within(partition_values))

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, if any, so that a write produces one file per bucket."""
        return df

    def folder_name(self, value: int) -> str:
        return f"{self.partition}={value:d}"

    def folders(self) -> dict[int, list[str]]:
        """Return all folders on disk by partition value, including those the table no longer references."""
        folders_by_partition = defaultdict(list)
        for folder in list_partition_folders(self.spark, self.folder):
            folders_by_partition[int(folder.rpartition("=")[2])].append(folder)
        return dict(folders_by_partition)

    def _layout(self) -> str:
        return (
            f"PARTITIONED BY ({self.partition}) LOCATION {to_sql_literal(self.folder)}"
        )

    def _for_writing(self, df: DataFrame) -> DataFrame:
        return self.schema.conform(df).selectExpr(
            f"* EXCEPT ({self.partition})", self.partition
        )

    def _register(self, partition_values: Sequence[int]) -> None:
        # IF NOT EXISTS is not enough: the in-memory catalog would reset an existing partition to its old location.
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        }
        if missing_values := {
            value
            for value in partition_values
            if self.folder_name(value) not in existing_partitions
        }:
            self._alter("ADD " + " ".join(map(self._clause, missing_values)))

    def _clause(self, value: int) -> str:
        return f"PARTITION ({self.partition} = {value:d})"

    def _within(self, partition_values: Iterable[int]) -> Column:
        return F.col(self.partition).isin(list(partition_values))


@dataclass(eq=False)
class FillTable(PartitionedTable):
    """A table with one partition per fill, so that a job reads and writes only the fills it needs.

    If ``buckets`` is set, person and bridge tables are also bucketed by person. This adds one shuffle
    at load time but avoids shuffling the table in downstream counts and reports.
    """

    buckets: int = 0

    def open_for_append(self, fill_ids: Sequence[int]) -> DataFrame:
        """Return the existing rows of the given fills in preparation for an append; see :meth:`by_bucket`.

        The partitions are registered first, so that files left by an interrupted write are included.
        """
        self._register(fill_ids)
        return self.read().filter(self._within(fill_ids))

    def insert_missing(self, df: DataFrame, fill_ids: Sequence[int]) -> None:
        """Insert rows with new keys into the fills, keeping existing rows. ``df`` must have one row per key."""
        self.append(
            self.by_bucket(
                filter_new_rows(df, self.open_for_append(fill_ids), self.schema.key)
            )
        )

    def delete_fill(self, fill_id: int) -> None:
        """Drop the fill's partition without reading or rewriting any rows."""
        self._alter(f"DROP IF EXISTS {self._clause(fill_id)}")
        self.release_base([fill_id])
        self._own.remove(fill_id)

    def by_bucket(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.buckets, self.schema.person)
            if self.buckets and self.schema.person
            else df
        )

    def _layout(self) -> str:
        if self.buckets and self.schema.person:
            return f"CLUSTERED BY ({self.schema.person}) INTO {self.buckets:d} BUCKETS {super()._layout()}"
        return super()._layout()

    def _for_writing(self, df: DataFrame) -> DataFrame:
        """Sort within partitions by property set or person, so that readers can skip irrelevant row groups."""
        sort_column = (
            "properties_id"
            if "properties_id" in self.schema.columns
            else self.schema.person
        )
        df = super()._for_writing(df)
        return df.sortWithinPartitions("fill_id", sort_column) if sort_column else df
