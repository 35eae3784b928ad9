"""Tests that shuffle partitions scale with the row count and that the session config is restored afterwards."""

import pytest

from gapcube.sizing import tasks_sized_for

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overlapping_contexts_restore_session_conf(spark, rows_per_task):
    original_conf = spark.conf.getAll
    first_context, second_context = (
        tasks_sized_for(spark, num_tasks * rows_per_task) for num_tasks in (30, 20)
    )
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), second_context:
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "30"
        first_context.__exit__(None, None, None)
        assert (
            spark.range(100).selectExpr("id % 50").distinct().rdd.getNumPartitions()
            == 20
        )
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_small_row_count_leaves_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with tasks_sized_for(spark, 1000):
        assert spark.conf.getAll == original_conf
