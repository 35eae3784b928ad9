"""Shared infrastructure for streaming jobs: state store settings, initial state and idempotent writes.

No job sets a watermark, because late rows must always be counted. State is therefore retained for the lifetime
of a job's checkpoint, and is stored on disk in RocksDB rather than on the executor heap.

All results, including running totals, are computed in state. Each batch only upserts the final values of its
changed rows into plain tables, so replaying a batch is idempotent.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gapcube.errors import IntegrityError
from gapcube.schemas import TableSchema
from gapcube.scratch import path_exists, temporary_path
from gapcube.session import run_concurrently
from gapcube.sizing import is_large, tasks_sized_for
from gapcube.sources.catalog import CatalogTable, PartitionedTable, PlainTable
from gapcube.sources.warehouse import Warehouse

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Spark rejects chained aggregations because a watermark could drop intermediate updates. These jobs set none.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# Each open state store holds a write buffer in memory, so unload stores on commit when a backlog spans many partitions.
BACKLOG_DEFAULTS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# Number of batches to retain a table's replaced files, so that in-flight readers can finish.
GRACE_BATCHES = 8

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain warehouse tables. The tables are tied to the job's ``checkpoint``.

    ``trigger`` holds the arguments to ``DataStreamWriter.trigger``; by default the job processes all available data
    and stops. ``backlog`` estimates the maximum rows per batch, usually the rows pending at the first start. It
    determines the number of state partitions, which is fixed for the lifetime of the checkpoint.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        checkpoint: str,
        trigger: Mapping[str, Any] | None = None,
        backlog: int = 0,
    ):
        self.warehouse = warehouse
        self.checkpoint = checkpoint
        self.trigger = dict(trigger or {"availableNow": True})
        self.backlog = backlog
        self._tables: list[CatalogTable] = []
        self._open_tables()

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    @abstractmethod
    def _open_tables(self) -> None:
        """Declare the job's tables with :meth:`_table`."""

    def _table(
        self, name: str, schema: TableSchema, partition: str | None = None
    ) -> PlainTable | PartitionedTable:
        table = self.warehouse.extra_table(name, schema, partition)
        self._tables.append(table)
        return table

    def _initial_state(self, df: DataFrame, parts: Mapping[str, str]) -> DataFrame:
        """Expose static rows as a stream that bootstraps the state once, so later batches need not reread them.

        ``parts`` maps part names to SQL predicates. Each part is copied to the checkpoint folder unless a previous
        run completed the copy. An interrupted copy can leave duplicate rows, so state updates must tolerate them.
        """
        spark = self.warehouse.spark
        folder = f"{self.checkpoint}/initial"
        pending = [
            name
            for name in parts
            if not path_exists(spark, f"{folder}/{name}/_SUCCESS")
        ]
        writes = (
            partial(
                df.filter(parts[name]).write.mode("append").parquet, f"{folder}/{name}"
            )
            for name in pending
        )
        run_concurrently(spark, *writes)
        return spark.readStream.schema(df.schema).parquet(f"{folder}/*")

    def _start(
        self,
        updates_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        staged_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start the query, passing each batch's changed rows to ``write_batch``.

        The rows are staged as Parquet first, so the callback can read them more than once.
        """
        spark = self.warehouse.spark
        has_large_backlog = is_large(spark, self.backlog)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with temporary_path(spark, "batch") as path:
                batch_df.write.parquet(path, partitionBy=list(staged_by) or None)
                staged_df = spark.read.schema(batch_df.schema).parquet(path)
                with tasks_sized_for(
                    spark, staged_df.count() if has_large_backlog else 0
                ):
                    write_batch(staged_df)
            for table in self._tables:
                table.discard_replaced(GRACE_BATCHES)

        is_new = not path_exists(spark, f"{self.checkpoint}/offsets")
        if is_new and not all(
            table.read().isEmpty()
            for table in self._tables
            if path_exists(spark, table.folder)
        ):
            raise IntegrityError(
                f"the tables were written under another checkpoint than {self.checkpoint}"
            )
        writer = (
            updates_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**self.trigger)
        )
        settings = STATE_DEFAULTS | (
            BACKLOG_DEFAULTS
            if has_large_backlog and self.trigger.get("availableNow")
            else {}
        )
        with _START_LOCK, _temporary_defaults(
            updates_df.sparkSession, settings
        ), tasks_sized_for(updates_df.sparkSession, self.backlog):
            return writer.option("checkpointLocation", self.checkpoint).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session, so that a query can copy them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
