from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gapcube import TableFolder, Warehouse
from gapcube.errors import FillError, IntegrityError
from gapcube.operators.graph import shortest_paths
from gapcube.plans.labels import append_labels, correct_labels, refresh_catalog
from gapcube.schemas import SCHEMAS, table
from gapcube.scratch import materialize, materialize_from, scratch_root
from gapcube.session import run_concurrently, create_small_df
from tests.support import reopen_warehouse, collect_sorted, write_landing, write_rows


def labels(spark, *rows):
    return create_small_df(spark, rows, SCHEMAS["entity_label"].ddl)


def test_existing_label_is_kept_until_corrected(spark, warehouse, capsys):
    initial_df = labels(
        spark,
        (2, 1, 7, "en", "second"),
        (1, 1, 7, "en", None),
        (3, 1, 7, "EN", "other"),
    )
    updates_df = labels(
        spark,
        (4, 2, 7, "en", "older fix"),
        (5, 2, 7, "en", "fix"),
        (6, 2, 8, "en", "new"),
    )
    for batch_df in (initial_df, updates_df, initial_df):
        append_labels(warehouse, batch_df)
    columns = "qid", "lang", "label_text", "fill_id"
    uncorrected_df = warehouse.read("entity_label")
    for _ in range(2):
        correct_labels(warehouse, updates_df)
    assert collect_sorted(uncorrected_df, *columns) == [
        (7, "EN", "other", 1),
        (7, "en", None, 1),
        (8, "en", "new", 2),
    ]
    assert collect_sorted(
        reopen_warehouse(warehouse).read("entity_label"), *columns
    ) == [
        (7, "EN", "other", 1),
        (7, "en", "fix", 1),
        (8, "en", "new", 2),
    ]
    warehouse.read("entity_label").explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_failed_write_preserves_existing_data(spark, warehouse):
    counts = warehouse.extra_table("counts", table("id", id="bigint", n="bigint"))
    counts.replace(spark.range(3).withColumn("n", F.lit(1)))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id", "IF(id = 99, raise_error('stop'), 2) AS n"
    )
    for write_fn in (counts.append, counts.upsert, counts.replace):
        with pytest.raises(Exception, match="stop"):
            write_fn(failing_df)
    counts.upsert(spark.range(2, 4).withColumn("n", F.lit(3)))
    assert collect_sorted(counts.read()) == [(0, 1), (1, 1), (2, 3), (3, 3)]
    counts.replace(spark.range(0))
    assert counts.read().isEmpty()


def test_upsert_matches_null_keys_and_replaced_files_expire_after_retention(
    spark, warehouse
):
    counts = warehouse.extra_table("counts", table("id", id="bigint", n="bigint"))
    snapshots = []
    for version in range(4):
        counts.upsert(
            create_small_df(
                spark, [(None, version), (version, version)], counts.schema.ddl
            )
        )
        counts.discard_replaced(keep=1)
        snapshots.append(counts.read())
    assert collect_sorted(spark.sql(f"SELECT * FROM {counts.name}")) == [
        (None, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted(snapshots[2]) == [(None, 2), (0, 0), (1, 1), (2, 2)]
    assert (
        len(list(Path(urlparse(counts.folder).path).glob("rewrite*"))) == 2
        and counts.unused_folders().count() == 1
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    counts = warehouse.extra_table(
        "counts", table("id", part="bigint", id="bigint", n="bigint"), "part"
    )
    counts.upsert(
        create_small_df(spark, [(1, 10, 0), (2, 20, 0), (2, 21, 0)], counts.schema.ddl)
    )
    files_before = set(counts.read().inputFiles())
    for rows in ([(2, 21, 1), (3, 30, 1)], []):
        counts.upsert(create_small_df(spark, rows, counts.schema.ddl))
    assert collect_sorted(counts.read()) == [
        (1, 10, 0),
        (2, 20, 0),
        (2, 21, 1),
        (3, 30, 1),
    ]
    assert [
        file.split("/")[-2] for file in files_before & set(counts.read().inputFiles())
    ] == ["part=1"]


def test_working_copy_does_not_modify_source(spark, make_tables):
    source = make_tables(human_country=[(1, 10, 30), (2, 10, 30)])
    countries = Warehouse.working_copy(source).table("human_country")
    countries.delete_fill(1)
    countries.insert_missing(
        create_small_df(
            spark, [(2, 10, 30), (2, 11, 30)], SCHEMAS["human_country"].ddl
        ),
        [2],
    )
    assert collect_sorted(countries.read()) == [(2, 10, 30), (2, 11, 30)]
    assert source.read("human_country").count() == 2


def test_obsolete_files_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse
):
    def make_countries_df(*rows):
        return create_small_df(spark, rows, SCHEMAS["human_country"].ddl)

    def list_data_files() -> set[Path]:
        return set(Path(urlparse(warehouse.location).path).rglob("*.parquet"))

    warehouse.table("human_country").insert_missing(
        make_countries_df((1, 10, 30), (2, 10, 30), (3, 10, 30)), [1, 2, 3]
    )
    files_before = list_data_files()
    reopened = reopen_warehouse(warehouse)
    reopened.table("human_country").delete_fill(1)
    reopened.table("human_country").replace_partitions(
        make_countries_df((2, 11, 31), (4, 11, 31)), [2, 4, 5]
    )
    reopened.table("human_country").delete_fill(4)
    reopened.table("human_country").insert_missing(
        make_countries_df((2, 11, 31), (2, 12, 31)), [2]
    )
    assert collect_sorted(reopened.read("human_country")) == [
        (2, 11, 31),
        (2, 12, 31),
        (3, 10, 30),
    ]
    assert files_before <= list_data_files() and {
        file.parent.name for file in list_data_files() - files_before
    } == {"fill_id=2"}
    unused_folders = collect_sorted(
        reopened.unused_folders(), "substring_index(folder, '/', -2)"
    )
    assert unused_folders == [
        ("human_country/fill_id=1",),
        ("human_country/fill_id=2",),
    ]


def test_committed_tasks_of_killed_write_do_not_create_duplicates(spark, warehouse):
    countries = warehouse.table("human_country")
    countries.open_for_append([1])
    # Simulate the output left by a process killed after a task commit but before the job commit.
    leftover_file = (
        Path(urlparse(countries.folder).path)
        / "_temporary/0/task_1_0001_m_000000/fill_id=1/part-0.parquet"
    )
    write_rows(leftover_file, "human_country", [(1, 10, 30)])
    reopened_table = reopen_warehouse(warehouse).table("human_country")
    reopened_table.insert_missing(
        create_small_df(
            spark, [(1, 10, 30), (1, 11, 30)], SCHEMAS["human_country"].ddl
        ),
        [1],
    )
    assert collect_sorted(reopened_table.read()) == [(1, 10, 30), (1, 11, 30)]


def test_rejects_existing_folder_not_registered_in_catalog(spark, warehouse):
    warehouse.table("human").append(
        spark.range(1).selectExpr("id AS fill_id", "id AS qid")
    )
    with pytest.raises(IntegrityError):
        Warehouse(spark, f"{warehouse.database}_other", warehouse.location).read(
            "human"
        )


def test_import_tables_copies_source_and_rejects_second_import(
    spark, warehouse, small_dir
):
    source = TableFolder(spark, small_dir)
    warehouse.import_tables(source)
    reopened = reopen_warehouse(warehouse)
    assert list(reopened.fills()) == list(source.fills())
    assert collect_sorted(reopened.read("human_sitelink")) == collect_sorted(
        source.read("human_sitelink")
    )
    with pytest.raises(FillError):
        reopened.import_tables(source)


def test_catalog_refresh_overwrites_data_but_preserves_project_ids(
    spark, make_tables, tmp_path
):
    warehouse = Warehouse.working_copy(
        make_tables(
            wiki_project=[(5, "a", None, "Old", None), (6, "gone", None, None, None)]
        )
    )
    catalog_files = {
        "catalog/project.tsv": ["type\tcode\tlabel\turl", "\tb\tB", "\ta\tA"],
        "catalog/country_iso.tsv": ["id\tlabel\tlang"],
        "catalog/gender_labels.tsv": ["id\tlabel\tlang\ttype", "701\tone\ten\tbias"],
    }
    for _ in range(2):
        refresh_catalog(warehouse, write_landing(spark, tmp_path, catalog_files))
    projects = collect_sorted(
        warehouse.read("wiki_project"), "code", "label_text", "project_id = 5"
    )
    assert projects == [("a", "A", True), ("b", "B", False)]
    assert collect_sorted(warehouse.read("label_catalog"), "src") == [
        ("701",),
        ("a",),
        ("b",),
    ]


def test_materialize_writes_under_shared_checkpoint_dir(spark):
    root = Path(urlparse(scratch_root(spark)).path)
    assert root.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert {
        Path(urlparse(file).path).parents[1]
        for file in materialize(spark.range(3)).inputFiles()
    } == {root}


def test_shortest_paths_retains_only_final_iteration_output(spark):
    edges_df = materialize(spark.range(20).selectExpr("id AS src", "id + 1 AS dst"))
    root = Path(urlparse(scratch_root(spark)).path)
    dirs_before = set(root.iterdir())
    assert shortest_paths(edges_df).count() == 210
    assert (
        dirs_before <= set(root.iterdir())
        and len(set(root.iterdir()) - dirs_before) == 1
    )


def test_materialize_from_deletes_only_its_own_intermediate_results(spark):
    source_df = materialize(spark.range(3))
    root = Path(urlparse(scratch_root(spark)).path)
    dirs_before = set(root.iterdir())
    result_df = materialize_from(
        lambda: materialize(source_df).union(
            materialize_from(lambda: materialize(source_df))
        )
    )
    assert (
        result_df.count() == 6
        and dirs_before <= set(root.iterdir())
        and len(set(root.iterdir()) - dirs_before) == 1
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
