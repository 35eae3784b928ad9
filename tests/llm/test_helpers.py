import subprocess
import sys
from itertools import accumulate

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gapcube.llm.columns import prefix_sums
from gapcube.llm.html_extraction import main_texts
from gapcube.llm.sampling import seeded_sample
from gapcube.llm.skew import join_salted, salt, collect_salt_mask, with_position
from gapcube.llm.token_files import TokenPart
from tests.support import collect_sorted


@pytest.fixture
def shuffling(spark):
    """Yield the session with auto-broadcast joins and AQE disabled, so small tables are shuffled like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_salted_join_distributes_hot_key_and_preserves_rows(shuffling):
    skewed_df = shuffling.range(6000).select(
        "id", F.expr("IF(id % 2 = 0, NULL, id) AS key"), salt("id")
    )
    joined_df = join_salted(
        skewed_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("size"), collect_salt_mask()),
        "key",
    )
    assert collect_sorted(joined_df, "id", "size") == [
        (i, 1 if i % 2 else 3000) for i in range(6000)
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_positions_are_contiguous_across_range_partitions(shuffling):
    numbered_df = with_position(shuffling.range(500).repartition(3), F.desc("id"))
    assert collect_sorted(numbered_df) == [(i, 499 - i) for i in range(500)]


def test_seeded_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted(
            seeded_sample(spark.range(5000).repartition(n), ["id"], 100, seed=1)
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100
    assert seeded_sample(spark.range(30), ["id"], 100, seed=1).count() == 30


def test_prefix_sums_handles_any_array_length(spark):
    arrays_df = spark.range(20).select(
        F.expr("slice(sequence(1, 20), 1, int(id)) AS numbers")
    )
    expected = [(list(accumulate(range(1, size + 1))),) for size in range(20)]
    assert collect_sorted(arrays_df.select(prefix_sums(F.col("numbers")))) == expected


def test_executor_code_unpickles_without_package_installed():
    loader = "import pickle, sys; sys.modules['gapcube'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader],
        input=cloudpickle.dumps([main_texts, TokenPart]),
        check=True,
    )
