"""Test that archive write and read parallelism scales with the number of facts."""

from pyspark.sql import functions as F

from gapcube.operators.people import build_profiles
from gapcube.plans.archive import restore_from_archive, write_archive
from tests.support import make_fill_row, collect_sorted


def test_archive_round_trip_uses_bounded_partition_sizes(
    spark, make_tables, tmp_path, rows_per_task
):
    person_keys = [(fill_id, qid) for fill_id in (1, 2) for qid in range(fill_id, 200)]
    tables = make_tables(
        fills=[
            make_fill_row(1, "2024-01-01", active=True),
            make_fill_row(2, "2024-01-08", active=True),
        ],
        human=[
            (fill_id, qid, 701, 1900 + qid % (fill_id + 1), None, 3)
            for fill_id, qid in person_keys
        ],
        human_sitelink=[(*key, code) for key in person_keys for code in "abc"],
    )
    write_archive(tables, str(tmp_path))
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    assert (
        max(
            row_count
            for _, row_count in facts_df.groupBy(F.input_file_name()).count().collect()
        )
        < 2.5 * rows_per_task
    )
    restored_df = restore_from_archive(spark, str(tmp_path), [1, 2])
    assert collect_sorted(restored_df) == collect_sorted(
        build_profiles(tables), *restored_df.columns
    )
    assert (
        restored_df.rdd.getNumPartitions() * rows_per_task
        >= facts_df.agg(F.sum("fill_count")).first()[0]
    )
