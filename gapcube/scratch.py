"""Intermediate tables in the shared scratch directory. This is the only module in the library that deletes files.

Everything deleted here has a unique name generated by this process, so pre-existing data is never affected.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Container, Hashable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def unique_name(prefix: str) -> str:
    """Generate a unique directory or database name with the given prefix."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


# Unique identifier included in every scratch path and database name of this process, and in no others.
RUN_NAME = unique_name("gapcube_scratch")

# The storage path of each DataFrame returned by :func:`materialize`.
_STAGE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# The staged DataFrames to be released by this thread's innermost :func:`materialize_from` call.
_INTERMEDIATE_STAGES: ContextVar[list[DataFrame]] = ContextVar("passing_stages")


def scratch_root(spark: SparkSession) -> str:
    """This process's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gapcube-"))
        checkpoint_dir = sc.getCheckpointDir()
    file_system, root_path = hadoop_path(spark, f"{checkpoint_dir}/{RUN_NAME}")
    return file_system.makeQualified(root_path).toString()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory without creating it."""
    return f"{scratch_root(spark)}/{unique_name(purpose)}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to the shared scratch directory and reading it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also gives
    the planner accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    path = scratch_path(rows.sparkSession, "stage")
    materialized_df = write_table(rows, path)
    _STAGE_PATHS[materialized_df] = path
    _INTERMEDIATE_STAGES.get([]).append(materialized_df)
    return materialized_df


def materialize_from(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then release the intermediate DataFrames that it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _INTERMEDIATE_STAGES.set(intermediate_dfs)
    try:
        df = build_fn()
    finally:
        _INTERMEDIATE_STAGES.reset(token)
    materialized_df = materialize(df)
    release(*intermediate_dfs)
    return materialized_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again, such as a loop's previous iteration."""
    for df in staged_dfs:
        if path := _STAGE_PATHS.pop(df, None):
            _delete_path(df.sparkSession, path)


def materialize_counting(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Like :func:`materialize`, but also count the rows matching each SQL condition (default: all) in the same pass."""
    observation = Observation()
    metrics = {
        f"matches_{index}": condition
        for index, condition in enumerate(conditions or ["true"])
    }
    materialized_df = materialize(
        rows.observe(
            observation,
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            ),
        )
    )
    return materialized_df, *map(observation.get.get, metrics)


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit, for long-running jobs that cannot defer cleanup to the end."""
    path = scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _delete_path(spark, path)


def discard_scratch(spark: SparkSession) -> None:
    """Delete only the scratch databases and the scratch directory created by this process."""
    for database in spark.catalog.listDatabases(f"{RUN_NAME}_*"):
        spark.sql(f"DROP DATABASE {database.name} CASCADE")
    _delete_path(spark, scratch_root(spark))


class ScratchFolder:
    """A new scratch subdirectory. Only this process writes to it, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = scratch_path(spark, purpose)

    @property
    def path(self) -> str:
        return self._path

    def remove_partitions(
        self, table_name: str, partition_names: Container[str]
    ) -> None:
        """Delete the partition directories with the given names, at any depth under the table's directory."""
        for partition_dir in list(list_partition_folders(self._spark, self._path)):
            if (
                partition_dir.startswith(f"{self._path}/{table_name}/")
                and partition_dir.rpartition("/")[2] in partition_names
            ):
                _delete_path(self._spark, partition_dir)


class OwnedFolders:
    """A registry of the uniquely named directories created by one writer, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[Hashable, list[str]] = {}

    def add(self, key: Hashable, path: str) -> None:
        self._paths.setdefault(key, []).append(path)

    def remove(self, key: Hashable) -> None:
        """Delete all directories registered under this key."""
        for path in self._paths.pop(key, []):
            _delete_path(self._spark, path)

    def trim(self, keep: int) -> None:
        """Delete all but the ``keep`` most recent directories for each key."""
        for paths in self._paths.values():
            while len(paths) > keep:
                _delete_path(self._spark, paths.pop(0))


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return a path's Hadoop ``FileSystem`` and ``Path`` objects, for operations that Spark's readers do not support."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_partition_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield ``column=value`` directories without descending into them. Hidden directories are searched."""
    file_system, jvm_path = hadoop_path(spark, path)
    for status in (
        file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    ):
        if status.isDirectory():
            subdir = status.getPath().toString()
            yield from (
                [subdir]
                if "=" in subdir.rpartition("/")[2]
                else list_partition_folders(spark, subdir)
            )


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.delete(jvm_path, True)
