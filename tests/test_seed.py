from datetime import date

import pytest

from gapcube.cli import main
from gapcube.errors import FillError, InputError
from gapcube.operators.people import build_profiles_with_orphans
from gapcube.plans.seed import SeedList, seed_from_lists
from gapcube.sources.lists import BRIDGE_COLUMNS, PEOPLE_COLUMNS
from tests.support import (
    lines_of,
    reopen_warehouse,
    collect_sorted,
    stopping_at,
    write_landing,
)

FIRST_DATE = date(2018, 1, 1)
PEOPLE = ["id\tgender\tbirthyear\tsitelinks", "1\t701\t1950\t2", "1\t702"]
LINKS = ["sitelink\thuman", "b\t1", "a\t01", "a\t1", "c\t9", "\\N\t1", "d\tx"]


def make_seed_lists(spark, links=LINKS) -> dict[str, SeedList]:
    return {
        "human": SeedList(lines_of(spark, "people.tsv", PEOPLE), PEOPLE_COLUMNS),
        "human_sitelink": SeedList(
            lines_of(spark, "links.tsv", links), BRIDGE_COLUMNS["human_sitelink"]
        ),
    }


def test_seed_loads_all_lists_into_each_fill_before_publishing(spark, warehouse):
    with stopping_at(warehouse.table("human_sitelink"), "append"):
        seed_from_lists(warehouse, make_seed_lists(spark), FIRST_DATE, weeks=2)
    warehouse = reopen_warehouse(warehouse)
    assert warehouse.fills().published() == []
    for _ in range(2):
        seed_from_lists(warehouse, make_seed_lists(spark), FIRST_DATE, weeks=2)
        assert [fill.dump_date for fill in warehouse.fills().published()] == [
            FIRST_DATE,
            date(2018, 1, 8),
        ]
        assert warehouse.read("human_sitelink").count() == 6
    actual = collect_sorted(
        build_profiles_with_orphans(warehouse),
        "fill_id",
        "qid",
        "is_orphan",
        "gender",
        "sitelinks",
    )
    assert actual == [
        (fill, *row)
        for fill in (1, 2)
        for row in [(1, False, 701, ["a", "b"]), (9, True, None, ["c"])]
    ]
    with pytest.raises(FillError):
        seed_from_lists(warehouse, make_seed_lists(spark), date(2019, 1, 1), weeks=1)


@pytest.mark.parametrize(
    ("links", "fault"),
    [
        (["sitelink\tHuman", "a\t1"], "links.tsv lacks human"),
        ([], "human_sitelink: .* or empty"),
    ],
)
def test_missing_column_or_header_leaves_warehouse_unchanged(
    spark, warehouse, links, fault
):
    with pytest.raises(InputError, match=fault):
        seed_from_lists(warehouse, make_seed_lists(spark, links), FIRST_DATE, weeks=2)
    assert (
        list(reopen_warehouse(warehouse).fills()) == []
        and warehouse.read("human").isEmpty()
    )


def test_cli_seeds_archives_and_reconciles(spark, warehouse, bare_dir, tmp_path):
    write_landing(
        spark, tmp_path, {"import/people.tsv": PEOPLE, "import/links.tsv": LINKS}
    )
    config = tmp_path / "settings.toml"
    config.write_text(f'database = "{warehouse.database}"\nlanding = "{tmp_path}"')
    commands = [
        ["lists", "2018-01-01", "--sitelink", "import/links.tsv"],
        ["archive", str(tmp_path / "archive")],
        ["reconcile", bare_dir, str(tmp_path / "report")],
    ]
    assert [
        main(["--config", str(config), *command], spark) for command in commands
    ] == [0, 0, 0]
    assert spark.read.parquet(str(tmp_path / "archive" / "facts")).count() == 6
    assert spark.read.parquet(str(tmp_path / "report" / "summary")).isEmpty()
