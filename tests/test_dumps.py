"""Test the dump parser and property coverage report against a pure-Python reference parser."""

import json
import re
from collections import Counter, defaultdict

import pytest

from gapcube.plans.parse import QUARANTINE_FILE, parse_complete_dumps
from gapcube.queries.files import parse_entity_dump, person_property_coverage
from gapcube.sources.landing import FolderLanding
from gapcube.sources.snapshot_files import FILE_NAMES
from tests.support import collect_sorted, sql_rows, write_tables

NOVALUE_SNAK_WITH_VALUE = {
    "snaktype": "novalue",
    "datavalue": {"value": {"id": "Q701"}},
}


def make_statement(value, rank: str = "normal", **extra_fields) -> dict:
    snak = (
        {"snaktype": "somevalue"}
        if value is None
        else {"snaktype": "value", "datavalue": {"value": value}}
    )
    return {"mainsnak": snak, "rank": rank, **extra_fields}


def person(qid: int, **claims) -> str:
    return (
        json.dumps(
            {
                "id": f"Q{qid}",
                "labels": [],
                "claims": {"P31": [make_statement({"id": "Q500"})], **claims},
            }
        )
        + ","
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    # Two synthetic dumps. Both contain malformed lines, and one is deliberately truncated.
    lines = [
        "[",
        person(
            1,
            P21=[
                make_statement({"id": "Q701"}),
                make_statement({"id": "Q702"}, "preferred"),
            ],
            P7000=[make_statement("x")] * 2,
        ),
        person(
            2,
            P21=[make_statement({"id": "Q701"}), make_statement(None, "preferred")],
            P7001=[make_statement("x")],
        ),
        person(
            3,
            P21=[make_statement("text"), make_statement({"id": "Q701"})],
            P7002=[make_statement("x", "deprecated")],
        ),
        person(
            4,
            P21=[make_statement({"id": "Q701"}, qualifiers={"P7003": []})],
            P07000=[make_statement("x")],
            Px=[],
        ),
        person(1, P21=[make_statement({"id": "Q703"})]),
        person(5)[:-3],
        person(7)[:-1] + " junk,",
        person(8) + person(9),
        person(10) + ",",
        person(
            11,
            P21=[
                {**make_statement({"id": "Q701"}), "mainsnak": NOVALUE_SNAK_WITH_VALUE}
            ],
        )[:-1],
        '{"id": "Q6", "claims": []},',
        "null,",
        "",
    ]
    dumps = {
        "dumps/kb-20240513-all.json.gz": [*lines, "]"],
        "dumps/kb-20240520-all.json.gz": lines,
    }
    rows = [
        (path, 2 * index, text)
        for path, dump_lines in dumps.items()
        for index, text in enumerate(dump_lines)
    ]
    return write_tables(tmp_path_factory.mktemp("dumps"), dump_line=rows[::-1])


def read_complete_dump(folder: str) -> dict[int, dict]:
    """Return the items in the folder's only complete dump, with best-rank statement values grouped by property."""
    dumps, items = defaultdict(list), {}
    for path, _, text in sql_rows("FROM dump_line", folder):
        dumps[path].append(text)
    (lines,) = (lines for lines in dumps.values() if lines[-1] == "]")
    for text in lines:
        try:
            item = json.loads(text.removesuffix(","))
            items.setdefault(int(re.fullmatch("Q([0-9]{1,18})", item["id"])[1]), item)
        except (ValueError, TypeError, KeyError):
            continue
        item["values"] = defaultdict(list)
        for property_key, statements in (item.get("claims") or {}).items():
            best_rank = (
                "preferred"
                if any(statement["rank"] == "preferred" for statement in statements)
                else "normal"
            )
            snaks = [
                statement["mainsnak"]
                for statement in statements
                if statement["rank"] == best_rank
            ]
            for snak in (snak for snak in snaks if snak["snaktype"] == "value"):
                item["values"][int(property_key[1:])].append(snak["datavalue"]["value"])
    return items


def numbers(
    item: dict, property_id: int, field: str = "id", pattern: str = "Q([0-9]{1,18})"
) -> set[int]:
    raw_values = (
        value.get(field, "")
        for value in item["values"].get(property_id, [])
        if isinstance(value, dict)
    )
    return {
        int(match[1]) for text in raw_values if (match := re.fullmatch(pattern, text))
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_all_six_output_files_match_reference_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    for qid, item in read_complete_dump(folder).items():
        values_by_file = {"occupation_parent": numbers(item, 279)}
        values_by_file["label"] = [
            label["value"]
            for lang, label in (item.get("labels") or {}).items()
            if lang == "en"
        ]
        if 500 in numbers(item, 31):
            sitelinks = item.get("sitelinks") or {}
            birth_years = numbers(item, 569, "time", "([+-][0-9]{1,9})-.*")
            attributes = (
                min(numbers(item, 21), default=None),
                min(birth_years, default=None),
                len(sitelinks),
            )
            expected.append(("human", qid, None, *attributes))
            values_by_file |= {
                "human_country": numbers(item, 27),
                "human_occupation": numbers(item, 106),
            }
            values_by_file["human_sitelink"] = sitelinks
        expected += [
            (name, qid, str(v), None, None, None)
            for name, values in values_by_file.items()
            for v in values
        ]
    assert Counter(
        collect_sorted(parse_entity_dump(spark, folder).drop("file_path"))
    ) == Counter(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_every_property_is_reported_for_every_gender(spark, request, tables):
    folder = request.getfixturevalue(tables)
    people = [
        item for item in read_complete_dump(folder).values() if 500 in numbers(item, 31)
    ]
    genders = [min(numbers(item, 21), default=None) for item in people]
    totals = Counter(
        (property_id, gender)
        for item, gender in zip(people, genders)
        for property_id in item["values"]
    )
    expected = [
        (
            property_id,
            gender,
            totals[property_id, gender],
            totals[property_id, gender] / gender_count,
        )
        for property_id in {property_id for property_id, _ in totals}
        for gender, gender_count in Counter(genders).items()
        if gender is not None
    ]
    assert collect_sorted(
        person_property_coverage(spark, folder).drop("file_path")
    ) == sorted(expected)


def test_returns_no_rows_without_a_dump(spark, bare_dir):
    assert (
        parse_entity_dump(spark, bare_dir).collect()
        == person_property_coverage(spark, bare_dir).collect()
        == []
    )


def test_parses_each_complete_dump_idempotently_and_reports_incomplete_dumps(
    spark, make_tables, tmp_path
):
    # Synthetic dumps: two complete ones with the same file name, and two whose last line is not exactly "]".
    dumps = {
        "a/x": ["[", person(1), "oops", "]"],
        "b/x": ["[", "]"],
        "c": ["[", person(1), "]", ""],
        "d": ["[", " ]"],
    }
    lines = [
        (path, line_no, text)
        for path, dump_lines in dumps.items()
        for line_no, text in enumerate(dump_lines)
    ]
    output = FolderLanding(spark, str(tmp_path))
    lines_df = make_tables(dump_line=lines).read("dump_line")
    first_run, second_run = (parse_complete_dumps(lines_df, output) for _ in range(2))
    assert first_run == second_run
    assert [(bool(dump.folder), dump.unreadable_lines) for dump in first_run] == [
        (1, 1),
        (1, 0),
        (0, 0),
        (0, 1),
    ]
    line_counts = {
        path: output.text(path).count() for (path,) in collect_sorted(output.listing())
    }
    zero_counts = {
        f"{dump.folder}/{name}": 0
        for dump in first_run[:2]
        for name in [*FILE_NAMES, QUARANTINE_FILE]
    }
    assert line_counts == zero_counts | {
        f"{first_run[0].folder}/{name}": 1 for name in ("human.csv", QUARANTINE_FILE)
    }
