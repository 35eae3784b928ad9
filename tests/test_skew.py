"""Tests that joins on a skewed key are split across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from gapcube.operators.claims import get_transitive_members
from gapcube.operators.hierarchy import count_under_ancestors, with_superclasses
from gapcube.operators.salting import salted_lookup
from gapcube.scratch import materialize
from gapcube.session import create_small_df
from tests.support import collect_sorted

NUM_ROWS = 30_000

# Scale the AQE thresholds down so that kilobytes of test data trigger the same skew handling as gigabytes on a cluster.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def held(spark):
    """Yield a skewed DataFrame with one row per person, where a third of the rows share the same value."""
    for key, value in SKEW_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield materialize(
        spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id", "IF(id % 3 = 0, 7, 10 + id % 500) AS value"
        )
    )
    for key in SKEW_JOIN_CONF:
        spark.conf.unset(key)


def assert_skew_split(result_df, expected_count: int, capsys) -> None:
    assert len(result_df.collect()) == expected_count
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_occupation_key_triggers_skew_join(spark, held, capsys):
    edges_df = spark.sql("SELECT 1L AS fill_id, 7L AS occupation, 8L AS parent")
    occupations_df = held.selectExpr(
        "1L AS fill_id",
        "id AS human_id",
        "value AS occupation",
        "int(NULL) AS superclass",
    )
    assert_skew_split(
        with_superclasses(materialize(occupations_df), materialize(edges_df)),
        NUM_ROWS + NUM_ROWS // 3,
        capsys,
    )
    people_df = held.selectExpr(
        "1L AS fill_id",
        "id AS qid",
        "701L AS gender",
        "array(7L, id + 10) AS occupations",
    )
    assert_skew_split(count_under_ancestors(people_df, edges_df), NUM_ROWS + 2, capsys)


def test_hot_class_key_triggers_skew_join(held, capsys):
    claims_df = materialize(
        held.selectExpr(
            "id AS subject", "31 AS property_id", "'Q' || value AS claim_value"
        )
    )
    assert_skew_split(get_transitive_members(claims_df, 7), NUM_ROWS // 3, capsys)


def test_salted_lookup_distributes_hot_key_evenly(spark, held):
    joined_df = salted_lookup(
        held, spark.range(1000).selectExpr("id AS value", "-id AS target"), ["value"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    source = [
        (1, 1, 5),
        (1, 1, 5),
        (1, 1, None),
        (1, 2, 6),
        (2, 1, 7),
        (None, 1, 8),
        (1, None, 9),
    ]
    source = create_small_df(spark, source, "graph int, node bigint, own int")
    lookup = [(1, 1, 10), (1, 1, 11), (2, 1, None), (None, 1, 12), (3, 3, 13)]
    lookup = create_small_df(spark, lookup, "graph int, node bigint, target int")
    join_keys = ["graph", "node"]
    assert collect_sorted(
        salted_lookup(source, lookup, join_keys, how)
    ) == collect_sorted(source.join(lookup, join_keys, how))


def test_salted_lookup_shuffles_each_side_once(spark, held, capsys):
    lookup_df = spark.range(400).selectExpr("id AS value", "-id AS target")
    joined_df = salted_lookup(held, lookup_df, ["value"], "left")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert collect_sorted(joined_df) == collect_sorted(
        held.join(lookup_df, "value", "left"), *joined_df.columns
    )
