"""Partition sizing based on row counts.

Spark splits files and coalesces shuffle partitions by compressed size, and never exceeds the configured partition
count. Narrow tables compress to a few bytes per row but take a hundred or more in a sort or hash table, so by default
memory per task grows with the input. These helpers scale the number of tasks instead.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1 << 19

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_FILE_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"

# Maps each session with active overrides to its original config and the task count requested by each ``with`` block.
_ACTIVE_OVERRIDES: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}
_OVERRIDES_LOCK = threading.Lock()


def get_task_count(size: int) -> int:
    """Return the number of tasks needed for ``size`` rows."""
    return max(1, -(-size // ROWS_PER_TASK))


def is_large(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` rows need more tasks than the session provides by default."""
    return get_task_count(size) > min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


def repartition_by_size(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Repartition by the key columns into enough partitions for ``size`` rows."""
    return (
        df.repartition(get_task_count(size), *key_cols)
        if is_large(df.sparkSession, size)
        else df.repartition(*key_cols)
    )


def repartition_if_large(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Like :func:`repartition_by_size`, but skip the shuffle for small inputs."""
    return (
        repartition_by_size(df, size, *key_cols)
        if is_large(df.sparkSession, size)
        else df
    )


@contextmanager
def tasks_sized_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Override the session config so that scans and shuffles in the block get enough tasks for ``size`` rows.

    Unlike a repartition, this preserves map-side aggregation of hot keys before the shuffle. Blocks may overlap
    across threads; the original config is restored when the last one exits.
    """
    with _OVERRIDES_LOCK:
        if needs_override := spark in _ACTIVE_OVERRIDES or is_large(spark, size):
            original_conf = {
                key: spark.conf.get(key, None)
                for key in (
                    _SHUFFLE_PARTITIONS_KEY,
                    _MIN_FILE_PARTITIONS_KEY,
                    _COALESCE_PARTITIONS_KEY,
                )
            }
            _ACTIVE_OVERRIDES.setdefault(spark, (original_conf, []))[1].append(
                get_task_count(size)
            )
            _apply_overrides(spark)
    try:
        yield
    finally:
        if needs_override:
            with _OVERRIDES_LOCK:
                _ACTIVE_OVERRIDES[spark][1].remove(get_task_count(size))
                _apply_overrides(spark)


def _apply_overrides(spark: SparkSession) -> None:
    settings, task_counts = _ACTIVE_OVERRIDES[spark]
    if task_counts:
        shuffle_partitions = max(
            int(
                settings[_SHUFFLE_PARTITIONS_KEY]
                or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            ),
            *task_counts,
        )
        min_file_partitions = max(
            int(
                settings[_MIN_FILE_PARTITIONS_KEY]
                or spark.sparkContext.defaultParallelism
            ),
            *task_counts,
        )
        settings = {
            _SHUFFLE_PARTITIONS_KEY: shuffle_partitions,
            _MIN_FILE_PARTITIONS_KEY: min_file_partitions,
            _COALESCE_PARTITIONS_KEY: False,
        }
    else:
        del _ACTIVE_OVERRIDES[spark]
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
