"""Tests that each streaming job matches the batch result despite out-of-order input and a mid-batch failure."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gapcube import TableFolder, Warehouse
from gapcube.queries import streams_sql
from gapcube.scratch import scratch_path
from gapcube.sources.catalog import PartitionedTable, PlainTable
from gapcube.streaming import job as stream_job
from gapcube.streaming.arrivals import CitizenshipCoverage, DumpIngest, ProjectMetrics
from gapcube.streaming.feed import (
    CurrentPeople,
    HourlyEdits,
    LiveMetrics,
    NewProjectAlerts,
)
from gapcube.streaming.state import upsert_changelog
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_fill_row,
    collect_sorted,
    write_rows,
)

NUM_CHUNKS = 3


@pytest.mark.parametrize(
    ("kind", "streamed", "sql"),
    [
        (CurrentPeople, ["human_change"], streams_sql.STREAM_CURRENT_PEOPLE),
        (HourlyEdits, ["human_change"], streams_sql.STREAM_HOURLY_EDITS),
        (NewProjectAlerts, ["human_change"], streams_sql.STREAM_NEW_PROJECT_ALERTS),
        (LiveMetrics, ["human_change"], streams_sql.STREAM_LIVE_METRICS),
        (ProjectMetrics, ["human_sitelink"], streams_sql.STREAM_PROJECT_METRICS),
        (
            CitizenshipCoverage,
            ["human", "human_country"],
            streams_sql.STREAM_CITIZENSHIP_COVERAGE,
        ),
        (DumpIngest, ["file_line"], streams_sql.STREAM_DUMP_INGEST),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, kind, streamed, sql
):
    rows_by_table = generate_edge_case_tables()
    source = TableFolder(spark, str(tmp_path))
    warehouse = Warehouse.working_copy(TableFolder(spark, odd_dir))
    checkpoint = scratch_path(spark, "checkpoint")
    monkeypatch.setattr(stream_job, "GRACE_BATCHES", 0)

    def write_chunk(index: int) -> None:
        for name in streamed:
            write_rows(
                tmp_path / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows_by_table[name][index::NUM_CHUNKS],
            )

    def run_job():
        job = kind(warehouse, checkpoint)
        job.start(
            *(source.stream(name, files_per_batch=1) for name in streamed)
        ).awaitTermination()
        return job

    def inject_failure_after(write_fn):
        def write_then_fail(*args) -> None:
            write_fn(*args)
            raise Stopped

        return write_then_fail

    write_chunk(0)
    run_job()
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(PlainTable, "replace", inject_failure_after(PlainTable.replace))
        patch.setattr(
            PartitionedTable, "upsert", inject_failure_after(PartitionedTable.upsert)
        )
        run_job()
    write_chunk(2)
    assert_matches_sql(run_job().result(), sql, odd_dir)


def test_rejects_new_checkpoint_for_populated_tables(spark, odd_dir, warehouse):
    changes_df = TableFolder(spark, odd_dir).stream("human_change")
    CurrentPeople(warehouse, scratch_path(spark, "checkpoint")).start(
        changes_df
    ).awaitTermination()
    with pytest.raises(Exception, match="checkpoint"):
        CurrentPeople(warehouse, scratch_path(spark, "checkpoint")).start(
            changes_df
        ).awaitTermination()


def test_state_store_conf_does_not_leak_into_session(spark, odd_dir, warehouse):
    query = HourlyEdits(warehouse, scratch_path(spark, "checkpoint")).start(
        TableFolder(spark, odd_dir).stream("human_change")
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in stream_job.STATE_DEFAULTS)


def test_upsert_changelog_retracts_only_previous_max_row(spark, warehouse, tmp_path):
    class Replacements(stream_job.StreamJob):
        def _open_tables(self) -> None:
            self.emitted = []

        def start(self, df):
            return self._start(
                upsert_changelog(df, "qid"),
                lambda batch_df: self.emitted.append(collect_sorted(batch_df)),
            )

        def result(self):
            return self.emitted

    job = Replacements(warehouse, str(tmp_path / "checkpoint"))
    batches = [
        [(1, None), (2, 5), (2, 6)],
        [(1, 3)],
        [(1, 2), (2, 6)],
        [(1, 7), (1, 9), (2, 8)],
        [(1, 10)],
    ]
    for batch_id, rows in enumerate(batches):
        write_rows(
            tmp_path / "human.parquet" / f"{batch_id}.parquet",
            "human",
            [(1, *row, 0, 0, 0) for row in rows],
        )
        stream_df = (
            TableFolder(spark, str(tmp_path)).stream("human").select("qid", "gender")
        )
        job.start(stream_df).awaitTermination()
    assert job.result() == [
        [(1, None, 1), (2, 6, 1)],
        [(1, None, -1), (1, 3, 1)],
        [],
        [(1, 3, -1), (1, 9, 1), (2, 6, -1), (2, 8, 1)],
        [(1, 9, -1), (1, 10, 1)],
    ]


def test_sparse_edits_do_not_rescan_base_fill_or_earlier_batches(
    spark, make_tables, tmp_path
):
    qids = [qid**5 for qid in range(-100, 100)]
    timestamp = datetime(2024, 4, 23, tzinfo=UTC)
    source = make_tables(
        fills=[make_fill_row(1, "2024-04-22", active=True)],
        human=[(1, qid, 701, None, None, 1) for qid in qids],
        human_sitelink=[(1, qid, "0") for qid in qids],
    )
    job = LiveMetrics(Warehouse.working_copy(source), str(tmp_path / "checkpoint"))
    for batch_id in (1, 2, 3):
        edited_qids = qids[:: 10 * batch_id]
        edits = [
            (
                batch_id,
                qid,
                timestamp,
                timestamp,
                False,
                701,
                None,
                None,
                None,
                None,
                [str(batch_id)],
            )
            for qid in edited_qids
        ]
        write_rows(
            tmp_path / "human_change.parquet" / f"{batch_id}.parquet",
            "human_change",
            edits,
        )
        query = job.start(TableFolder(spark, str(tmp_path)).stream("human_change"))
        query.awaitTermination()
        if batch_id > 1:
            assert query.lastProgress.numInputRows == len(edits)
            assert all(
                state.numRowsUpdated <= len(edits)
                for state in query.lastProgress.stateOperators
            )
        # Deliberately corrupt all people and edit files so that any batch that rereads one fails.
        for file in [
            *Path(source.folder).glob("human*"),
            *filter(Path.is_file, tmp_path.rglob("*.parquet")),
        ]:
            file.write_bytes(b"spoilt")
    assert collect_sorted(job.result(), "dim_value", "base_total", "live_total") == [
        ("", 200, 200),
        ("0", 200, 180),
        ("1", 0, 7),
        ("2", 0, 6),
        ("3", 0, 7),
    ]


def test_batch_rewrites_only_partitions_with_updated_people(spark, warehouse, tmp_path):
    job = CurrentPeople(warehouse, str(tmp_path / "checkpoint"))
    timestamp = datetime(2024, 4, 23, tzinfo=UTC)
    files = []
    for batch_id, qids in enumerate([[1, 2**60], [-5, 2], [2, 3]]):
        edits = [
            (
                batch_id,
                qid,
                timestamp,
                timestamp,
                False,
                701,
                None,
                None,
                None,
                None,
                None,
            )
            for qid in qids
        ]
        write_rows(
            tmp_path / "human_change.parquet" / f"{batch_id}.parquet",
            "human_change",
            edits,
        )
        job.start(
            TableFolder(spark, str(tmp_path)).stream("human_change")
        ).awaitTermination()
        files.append(set(job.result().inputFiles()))
    assert files[0] == files[1] & files[2] != files[1]
    assert collect_sorted(job.result(), "qid", "revision_id") == [
        (-5, 1),
        (1, 0),
        (2, 2),
        (3, 2),
        (2**60, 0),
    ]


def test_sitelinks_of_late_arriving_people_are_counted_after_restart(
    spark, warehouse, tmp_path
):
    write_rows(
        tmp_path / "human_sitelink.parquet" / "0.parquet",
        "human_sitelink",
        [(1, 1, "a"), (1, 2, "a")],
    )
    job = ProjectMetrics(warehouse, str(tmp_path / "checkpoint"))
    for num_loaded in range(3):
        job.start(
            TableFolder(spark, str(tmp_path)).stream("human_sitelink")
        ).awaitTermination()
        assert collect_sorted(job.result(), "total") == [(num_loaded,)] * (
            num_loaded > 0
        )
        person_df = spark.range(1).selectExpr(
            "1 AS fill_id", f"{num_loaded + 1} AS qid", "701 AS gender"
        )
        warehouse.table("human").insert_missing(person_df, [1])


def test_ingested_rows_are_written_once_unless_earlier_line_arrives(
    spark, warehouse, tmp_path, capsys
):
    people_path = "parsed/20240429/human.csv"
    links_path = "parsed/20240429/human_sitelink.csv"
    batches = [
        [(people_path, 5, "1,701"), (links_path, 5, "1,a")],
        [(people_path, 6, "2,701"), (people_path, 7, "1,703"), (links_path, 1, "1,a")],
        [(people_path, 1, "2,702")],
    ]
    job = DumpIngest(warehouse, str(tmp_path / "checkpoint"))
    files = []
    for batch_id, lines in enumerate(batches):
        write_rows(
            tmp_path / "file_line.parquet" / f"{batch_id}.parquet", "file_line", lines
        )
        job.start(
            TableFolder(spark, str(tmp_path)).stream("file_line")
        ).awaitTermination()
        files.append(
            {
                file
                for target in job.targets.values()
                for file in target.read().inputFiles()
            }
        )
    assert (
        files[0] < files[1]
        and files[0] < files[2]
        and list(map(len, files)) == [2, 3, 3]
    )
    landed_df = spark.table(f"{warehouse.database}.landed_human")
    landed_df.explain()
    assert (
        collect_sorted(landed_df, "qid", "gender") == [(1, 701), (2, 702)]
        and "Exchange" not in capsys.readouterr().out
    )


def test_backlog_is_loaded_with_bounded_rows_per_task(
    spark, warehouse, tmp_path, rows_per_task
):
    path = "parsed/20240429/human.csv"
    checkpoint = str(tmp_path / "checkpoint")
    original_conf = spark.conf.getAll
    backlog_lines = [(path, 10 + i, f"{i % 900},701") for i in range(1000)]
    for batch_id, lines in enumerate(
        [backlog_lines, [(path, 1, "5,702"), (path, 2000, "6,702")]]
    ):
        write_rows(
            tmp_path / "file_line.parquet" / f"{batch_id}.parquet", "file_line", lines
        )
        job = DumpIngest(warehouse, checkpoint, backlog=len(lines))
        query = job.start(TableFolder(spark, str(tmp_path)).stream("file_line"))
        query.awaitTermination()
        assert query.lastProgress.stateOperators[
            0
        ].numShufflePartitions * rows_per_task == len(backlog_lines)
    assert collect_sorted(job.result(), "gender", "people") == [(701, 899), (702, 1)]
    assert spark.conf.getAll == original_conf
