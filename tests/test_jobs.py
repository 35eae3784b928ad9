"""End-to-end job tests against a real warehouse and real files, including recovery from interrupted runs."""

import gzip
import json
from datetime import UTC, date, datetime

import pytest

from gapcube import PROJECT, CubeSpec, Warehouse
from gapcube.cli import main
from gapcube.errors import FillError, InputError, IntegrityError
from gapcube.fills import FillState, FillType, ids_of
from gapcube.functions import ids
from gapcube.model import EVERYONE, OCCUPATION
from gapcube.operators.cube import count_people
from gapcube.operators.lookups import read_stored_metrics
from gapcube.plans import ingest, scheduled
from gapcube.plans.labels import load_label_list, refresh_catalog
from gapcube.plans.lifecycle import create_fill
from gapcube.plans.occupations import add_superclasses
from gapcube.plans.parse import parse_dump, parse_dump_file
from gapcube.plans.recent_changes import merge_recent_changes
from gapcube.plans.retention import purge_old_fills
from gapcube.schemas import DERIVED_TABLES
from gapcube.settings import Settings
from gapcube.sources.landing import FolderLanding
from gapcube.sources.snapshot_files import FILE_NAMES
from gapcube.sources.warehouse import SNAPSHOT_TABLES
from tests.support import (
    make_fill_row,
    lines_of,
    reopen_warehouse,
    collect_sorted,
    stopping_at,
    write_landing,
)

DUMP_DATE = date(2024, 4, 29)
SMALL_CUBE = CubeSpec((PROJECT,), (EVERYONE,))

# Input files for one snapshot. The malformed lines are synthetic test data.
SNAPSHOT = {
    "human.csv": ["1,701,1950,2", r"2,702,\N,0", "1,702,1900,9", "oops"],
    "human_country.csv": ["1,30", "1,030", "2,"],
    "human_occupation.csv": ["1,50"],
    "human_sitelink.csv": ["1,a", "1,b"],
    "label.csv": ['1,"One, the"', '2,"open'],
    "occupation_parent.csv": [],
    "notes.txt": ["ignored"],
}


def make_landing(spark, root, files=SNAPSHOT, folder="parsed/20240429"):
    return write_landing(
        spark,
        root,
        {"dumps/kb-20240429-all.json.gz": []}
        | {f"{folder}/{name}": lines for name, lines in files.items()},
    )


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted(warehouse.read(name))
        for name in (*SNAPSHOT_TABLES, "entity_label", *DERIVED_TABLES)
    }


def states(warehouse: Warehouse) -> list[str]:
    return [fill.state for fill in reopen_warehouse(warehouse).fills()]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return make_landing(spark, tmp_path_factory.mktemp("landing"))


@pytest.fixture(scope="module")
def finished(spark, landing) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    scheduled.run(warehouse, landing, Settings(), as_of=DUMP_DATE)
    return warehouse


def test_run_reconciles_line_counts_and_records_stages(finished, landing):
    table_rows = collect_tables(finished)
    assert table_rows["human"] == [
        (1, 1, 701, 1950, None, 2),
        (1, 2, 702, None, None, 0),
    ]
    assert [row[2:] for row in table_rows["load_report"]] == [
        ("human.csv", 4, 1, 1, 0, 2),
        ("human_country.csv", 3, 1, 1, 0, 1),
        ("human_occupation.csv", 1, 0, 0, 0, 1),
        ("human_sitelink.csv", 2, 0, 0, 0, 2),
        ("label.csv", 2, 1, 0, 0, 1),
        ("occupation_parent.csv", 0, 0, 0, 0, 0),
    ]
    assert [row[3] for row in table_rows["rejected_line"]] == ["oops", "2,", '2,"open']
    assert (
        len(table_rows["metric_coverage"]) == 14
        and len(table_rows["property_set"]) == 7
    )
    fill = reopen_warehouse(finished).fills().latest()
    assert list(fill.stages) == list(scheduled.STEPS) and all(
        map(fill.has_finished, scheduled.STEPS)
    )
    assert fill.detail["extant_csvs"] == FILE_NAMES
    assert scheduled.run(finished, landing, Settings(), as_of=DUMP_DATE) is None


@pytest.mark.parametrize(
    "table", ["human_sitelink", "load_report", "cell_long", "cell", "metric_coverage"]
)
def test_next_run_resumes_interrupted_run(warehouse, landing, finished, table):
    with stopping_at(warehouse.table(table), "append"):
        scheduled.run(warehouse, landing, Settings(), as_of=DUMP_DATE)
    (fill,) = reopen_warehouse(warehouse).fills()
    assert (
        fill.state is FillState.BUILDING
        and "Stopped" in list(fill.stages.values())[-1]["exception"]
    )
    scheduled.run(reopen_warehouse(warehouse), landing, Settings(), as_of=DUMP_DATE)
    assert states(warehouse) == ["published"]
    assert collect_tables(reopen_warehouse(warehouse)) == collect_tables(finished)


def test_run_interrupted_after_publish_resumes_before_next_dump(
    spark, warehouse, tmp_path
):
    landing = make_landing(spark, tmp_path)
    write_landing(spark, tmp_path, {"dumps/kb-20240506-all.json.gz": []})
    old_fill = create_fill(warehouse, date(2020, 1, 1), "test")
    with stopping_at(warehouse.table("human"), "delete_fill"):
        scheduled.run(warehouse, landing, Settings(cube=SMALL_CUBE), as_of=DUMP_DATE)
    warehouse = reopen_warehouse(warehouse)
    assert (
        scheduled.run(
            warehouse, landing, Settings(cube=SMALL_CUBE), as_of=DUMP_DATE
        ).dump_date
        == DUMP_DATE
    )
    assert (
        warehouse.fills()[old_fill.fill_id].is_purged
        and len(ids_of(warehouse.fills())) == 2
    )


def test_selected_steps_enforce_dependencies_and_backfill_skips_purge(
    warehouse, landing
):
    settings = Settings(cube=SMALL_CUBE)
    for step in ("metrics", "publish"):
        with pytest.raises(FillError):
            scheduled.run(
                warehouse, landing, settings, DUMP_DATE, steps=[step], backfill=True
            )
    assert (
        scheduled.run(
            warehouse, landing, settings, DUMP_DATE, steps=["load"], backfill=True
        ).state
        is FillState.BUILDING
    )
    fill = scheduled.run(
        warehouse, landing, settings, DUMP_DATE, backfill=True, as_of=date(2030, 1, 1)
    )
    assert (fill.fill_id, fill.state, fill.is_purged) == (1, FillState.PUBLISHED, False)
    scheduled.run(warehouse, landing, Settings(), DUMP_DATE, backfill=True)
    assert (
        states(warehouse) == ["published"]
        and warehouse.read("metric_coverage").count() == 14
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_run_rejects_building_fill_owned_by_another_job(warehouse, landing, overwrite):
    create_fill(warehouse, DUMP_DATE, "ingest")
    with pytest.raises(FillError):
        scheduled.run(warehouse, landing, Settings(overwrite=overwrite))


@pytest.mark.parametrize("stopped_in", ["purge_old_fills", "store_metrics"])
def test_reload_after_interrupted_run_loads_corrected_data_without_purging(
    spark, warehouse, landing, tmp_path, stopped_in
):
    settings = Settings(cube=SMALL_CUBE, overwrite=True)
    create_fill(warehouse, date(2020, 1, 1), "test")
    with stopping_at(scheduled, stopped_in):
        scheduled.run(warehouse, landing, settings)
    warehouse = reopen_warehouse(warehouse)
    corrected_landing = make_landing(
        spark, tmp_path, SNAPSHOT | {"human.csv": ["1,703,1950,2"]}
    )
    assert (
        scheduled.reload_date(warehouse, corrected_landing, settings, DUMP_DATE).fill_id
        == 3
    )
    assert states(warehouse) == ["building", "superseded", "published"]
    assert collect_sorted(warehouse.read("human"), "fill_id", "gender") == [
        (2, 701),
        (2, 702),
        (3, 703),
    ]
    assert not any(fill.is_purged for fill in warehouse.fills())


def test_release_check_blocks_publish_when_row_count_drops(spark, warehouse, tmp_path):
    settings = Settings(cube=SMALL_CUBE, release_check=True)
    next_dump_date = date(2024, 5, 6)
    scheduled.reload_date(warehouse, make_landing(spark, tmp_path), settings, DUMP_DATE)
    landing = make_landing(
        spark, tmp_path, SNAPSHOT | {"human.csv": ["1,701,1950,2"]}, "parsed/20240506"
    )
    with pytest.raises(IntegrityError, match="shrunk"):
        scheduled.run(warehouse, landing, settings, next_dump_date)
    assert states(warehouse) == ["published", "building"]


def test_label_load_seq_follows_ingestion_order(spark, warehouse, tmp_path):
    ingest.ingest(
        warehouse,
        make_landing(spark, tmp_path, SNAPSHOT | {"label.csv": ["1,a", "2,b"]}),
    )
    ingest.ingest(
        warehouse,
        make_landing(
            spark, tmp_path, SNAPSHOT | {"label.csv": ["3,c"]}, "parsed/20240506"
        ),
    )
    load_label_list(
        warehouse, lines_of(spark, "labels.tsv", ["id\tlabel\tlang", "4\td\ten"])
    )
    labels_by_seq = dict(
        collect_sorted(warehouse.read("entity_label"), "load_seq", "label_text")
    )
    assert list(labels_by_seq.values()) == ["a", "b", "c", "d"]


def test_missing_input_file_fails_before_any_write(spark, warehouse, tmp_path):
    landing = make_landing(
        spark,
        tmp_path,
        {name: lines for name, lines in SNAPSHOT.items() if name != "label.csv"},
    )
    with pytest.raises(InputError, match="label.csv"):
        ingest.ingest(warehouse, landing, DUMP_DATE)
    assert states(warehouse) == [] and warehouse.read("human").isEmpty()


@pytest.mark.parametrize("buckets", [0, 2])
def test_resumed_ingest_inserts_only_missing_keys(spark, warehouse, tmp_path, buckets):
    warehouse = Warehouse(spark, warehouse.database, buckets=buckets)
    trial_files = dict.fromkeys(FILE_NAMES, []) | {
        "human.csv": [r"1,\N,\N,\N", "3,701,1,1"],
        "label.csv": ["1,First"],
    }
    ingest.ingest(
        warehouse,
        make_landing(spark, tmp_path, trial_files, "parsed/20240429/trial"),
        DUMP_DATE,
        subset="trial",
    )
    landing = make_landing(spark, tmp_path)
    ingest.resume(warehouse, landing)
    table_rows = collect_tables(warehouse)
    assert [row[1:3] for row in table_rows["human"]] == [(1, None), (2, 702), (3, 701)]
    assert [row[-1] for row in table_rows["entity_label"]] == ["First"]
    ingest.resume(warehouse, landing)
    assert collect_tables(warehouse) == table_rows and states(warehouse) == ["building"]


def test_reload_supersedes_published_fill_only_when_complete(
    spark, warehouse, landing, tmp_path
):
    scheduled.reload_date(warehouse, landing, Settings(cube=SMALL_CUBE), DUMP_DATE)
    corrected_landing = make_landing(
        spark, tmp_path, SNAPSHOT | {"human.csv": ["1,703,1950,2"]}
    )
    with pytest.raises(FillError):
        scheduled.reload_date(
            warehouse, corrected_landing, Settings(cube=SMALL_CUBE), DUMP_DATE
        )
    settings = Settings(cube=SMALL_CUBE, overwrite=True)
    with stopping_at(scheduled, "publish"):
        scheduled.reload_date(warehouse, corrected_landing, settings, DUMP_DATE)
    assert states(warehouse) == ["published", "building"]
    warehouse = reopen_warehouse(warehouse)
    scheduled.reload_date(warehouse, corrected_landing, settings, DUMP_DATE)
    assert states(warehouse) == ["superseded", "published"]
    assert collect_sorted(warehouse.read("human"), "fill_id", "gender") == [
        (1, 701),
        (1, 702),
        (2, 703),
    ]
    assert collect_sorted(
        read_stored_metrics(warehouse.latest(), []), "gender", "total"
    ) == [(703, 1)]


@pytest.fixture
def one_person(make_tables) -> Warehouse:
    return Warehouse.working_copy(
        make_tables(
            fills=[make_fill_row(1, "2024-04-22", active=True)],
            human=[(1, 1, 701, 1950, 1950, 2)],
            human_country=[(1, 1, 1950)],
            human_sitelink=[(1, 1, "1950"), (1, 1, "new")],
            human_occupation=[(1, 1, 50), (1, 1, 51), (1, 1, 60)],
            occupation_parent=[(1, 50, 60), (1, 51, 61), (1, 50, 61), (1, 61, 70)],
            wiki_project=[(9, "1950", None, None, None)],
        )
    )


def make_catalog_lists(code_column: str) -> dict[str, list[str]]:
    projects = [f"{code_column}\ttype\tlabel\turl", "1950", "new"]
    header = ["id\tlabel\tlang\ttype"]
    return {
        "catalog/project.tsv": projects,
        "catalog/country_iso.tsv": header,
        "catalog/gender_labels.tsv": header,
    }


def test_invalid_header_leaves_project_table_unchanged(spark, one_person, tmp_path):
    with pytest.raises(InputError, match="lacks code"):
        refresh_catalog(
            one_person, write_landing(spark, tmp_path, make_catalog_lists("Code"))
        )
    assert collect_sorted(one_person.read("wiki_project"), "project_id", "code") == [
        (9, "1950")
    ]


def test_add_superclasses_is_idempotent(one_person):
    assert [add_superclasses(one_person), add_superclasses(one_person)] == [[1], []]
    occupations = collect_sorted(
        one_person.read("human_occupation"), "occupation", "superclass"
    )
    assert occupations == [(50, 1), (51, 1), (60, 3), (61, 2)]


def test_counting_inherited_occupations_is_opt_in(one_person, make_tables):
    direct_counts = collect_sorted(count_people(one_person, OCCUPATION))
    add_superclasses(one_person)
    assert collect_sorted(count_people(one_person, OCCUPATION)) == direct_counts
    assert collect_sorted(
        count_people(one_person.with_inherited_occupations(), OCCUPATION)
    ) == [*direct_counts, (1, 701, 61, 1)]
    merged = one_person.at(
        [
            merge_recent_changes(
                one_person, make_tables().read("human_change")
            ).fill.fill_id
        ]
    )
    assert collect_sorted(
        merged.read("human_occupation"), "occupation", "superclass"
    ) == [(50, None), (51, None), (60, None)]


def test_retried_change_feed_merge_resumes_same_fill(one_person, make_tables):
    changed_at = datetime(2024, 4, 24, 23, tzinfo=UTC)
    revision = (
        5,
        2,
        changed_at,
        changed_at,
        False,
        702,
        None,
        None,
        [30],
        None,
        ["a", "a"],
    )
    changes_df = make_tables(human_change=[revision]).read("human_change")
    base_rows = collect_tables(one_person.at([1]))
    with stopping_at(one_person.table("human_country"), "append"):
        merge_recent_changes(one_person, changes_df)
    first_fill, second_fill = (
        merge_recent_changes(one_person, changes_df).fill for _ in range(2)
    )
    assert first_fill == second_fill
    assert (first_fill.fill_id, first_fill.fill_type, first_fill.dump_date) == (
        2,
        FillType.RECENT_CHANGES,
        changed_at.date(),
    )
    assert collect_sorted(
        one_person.at([2]).read("human"), "qid", "sitelink_count"
    ) == [(1, 2), (2, 1)]
    assert collect_sorted(one_person.at([2]).read("human_country"), "country") == [
        (30,),
        (1950,),
    ]
    assert one_person.at([2]).read("occupation_parent").count() == 4
    assert collect_tables(one_person.at([1])) == base_rows


def entity(qid: int, label: str | None = None, sitelinks=(), **claims) -> str:
    """Build a synthetic JSON dump line. A '!' prefix marks a claim value as deprecated; None means unknown."""

    def make_statement(value: str | None) -> dict:
        if value is None:
            return {"mainsnak": {"snaktype": "somevalue"}, "rank": "normal"}
        content = {"time" if "T" in value else "id": value.lstrip("!"), "precision": 9}
        snak = {"snaktype": "value", "datavalue": {"value": content}}
        return {"mainsnak": snak, "rank": "deprecated" if value[0] == "!" else "normal"}

    fields = {
        "labels": label
        and {"de": {"value": "nein"}, "en": {"language": "en", "value": label}},
        "sitelinks": {code: {"site": code, "badges": []} for code in sitelinks},
        "claims": {"P18": [{"mainsnak": {"datavalue": {"value": "a.jpg"}}}]}
        | {
            property_id: list(map(make_statement, values))
            for property_id, values in claims.items()
        },
    }
    # Dumps serialize an empty map as an empty list.
    return json.dumps(
        {"type": "item", "id": f"Q{qid}"}
        | {name: value or [] for name, value in fields.items()}
    )


ENTITIES = [
    entity(
        1,
        'A "b",\nc',
        ["a", "b"],
        P31=["Q500"],
        P21=["!Q1", "Q702"],
        P27=["Q30", None, "Q30"],
        P569=["-0310-00-00T00:00:00Z"],
    ),
    entity(2, P31=["Q7", "Q500"], P106=["Q50"]),
    entity(3, "Not a person", ["a"], P31=["!Q500"], P21=["Q701"]),
    entity(50, "Job", P279=["Q60"]),
    json.dumps(
        {"type": "property", "id": "P31", "labels": {"en": {"value": "instance of"}}}
    ),
]


def write_dump(root, text: str) -> None:
    (root / "dumps").mkdir(parents=True)
    (root / "dumps" / "kb-20240429-all.json.gz").write_bytes(
        gzip.compress(text.encode())
    )


def test_cli_loads_and_publishes_json_dump(spark, warehouse, tmp_path, capsys):
    write_dump(tmp_path, "[\n" + ",\n".join(ENTITIES) + "\n]\n")
    config = tmp_path / "settings.toml"
    config.write_text(
        f'database = "{warehouse.database}"\nlanding = "{tmp_path}"\nkeep_days = 99999\nsuperclass_levels = 1'
    )
    assert [
        main(["--config", str(config), *command], spark)
        for command in (["run"], ["fills"], ["reload", "20240429"])
    ] == [0, 0, 1]
    assert "fill 1 of 2024-04-29 is published" in capsys.readouterr().out
    table_rows = collect_tables(reopen_warehouse(warehouse))
    assert table_rows["human"] == [
        (1, 1, 702, -310, None, 2),
        (1, 2, None, None, None, 0),
    ]
    assert table_rows["human_country"] == [(1, 1, 30)]
    assert table_rows["human_sitelink"] == [(1, 1, "a"), (1, 1, "b")]
    assert table_rows["human_occupation"] == [(1, 2, 50, 1), (1, 2, 60, 2)]
    assert {row[2]: row[4] for row in table_rows["entity_label"]} == {
        1: 'A "b",\nc',
        3: "Not a person",
        50: "Job",
    }


def test_cli_publishes_manually_ingested_fill(spark, warehouse, landing, tmp_path):
    config = tmp_path / "settings.toml"
    config.write_text(
        f'database = "{warehouse.database}"\nlanding = "{landing.root}"\ncube.dimensions = []'
    )
    commands = [
        ["publish", "1"],
        ["ingest"],
        ["publish", "1"],
        ["retention", "--dry-run"],
        ["unused"],
        ["reclaim"],
    ]
    assert [
        main(["--config", str(config), *command], spark) for command in commands
    ] == [1, 0, 0, 0, 0, 0]
    assert (
        states(warehouse) == ["published"]
        and reopen_warehouse(warehouse).read("human").count() == 2
    )


@pytest.mark.parametrize(
    "text",
    [f"[\n{ENTITIES[1]},\n", f"{ENTITIES[1]}\n]\n", ""],
    ids=["end", "start", "all"],
)
def test_truncated_dump_is_not_published(spark, one_person, tmp_path, text):
    write_dump(tmp_path, text)
    with pytest.raises(InputError, match="cut off"):
        scheduled.run(
            one_person,
            FolderLanding(spark, str(tmp_path)),
            Settings(max_unreadable_lines=9),
        )
    assert (
        one_person.fills().latest().fill_id == 1 and not (tmp_path / "parsed").exists()
    )


def test_parse_enforces_malformed_line_limit_and_keeps_first_duplicate(spark, tmp_path):
    truncated_line = ENTITIES[0][: ENTITIES[0].index("}}") + 2]
    duplicate_line = entity(2, P31=["Q500"], P21=["Q701"])
    write_dump(tmp_path, f"[\n{ENTITIES[1]},\n{truncated_line}\n{duplicate_line}\n]\n")
    landing = FolderLanding(spark, str(tmp_path))
    with pytest.raises(InputError, match="1 unreadable"):
        parse_dump(landing, DUMP_DATE)
    assert not (tmp_path / "parsed").exists()
    folder = parse_dump(landing, DUMP_DATE, max_unreadable=1)
    parse_dump_file(
        spark,
        f"{tmp_path}/dumps/kb-20240429-all.json.gz",
        f"{tmp_path}/{folder}/",
        max_unreadable=1,
    )
    assert collect_sorted(landing.lines(f"{folder}/human.csv"), "line_text") == [
        (r"2,\N,\N,0",)
    ]
    assert landing.lines(f"{folder}/unreadable.txt").count() == 1
