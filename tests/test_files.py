import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gapcube import TableFolder
from gapcube.errors import InputError
from gapcube.functions.text import (
    parse_compact_date,
    entity_number,
    signed_year,
    strict_integer,
)
from gapcube.queries.files import parser_output_expiry, validate_dump_folders
from gapcube.session import create_small_df
from gapcube.sources import snapshot_files as files
from gapcube.sources.exports import (
    read_json_map,
    read_label_files,
    write_json_map,
    write_label_files,
)
from gapcube.sources.landing import get_folder_expiry
from gapcube.sources.lists import parse_label_list, parse_snapshot_list
from gapcube.sources.tsv import read_tsv
from tests.support import lines_of, collect_sorted, write_landing


def apply_to_cases(spark, function, cases: dict) -> dict:
    input_df = create_small_df(spark, [(text,) for text in cases], "text string")
    return dict(map(tuple, input_df.select("text", function(F.col("text"))).collect()))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            strict_integer,
            {
                "0" * 30 + "7": 7,
                "-0": 0,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
            },
        ),
        (
            strict_integer,
            dict.fromkeys(
                [
                    "",
                    "-",
                    "+1",
                    " 1",
                    "1 ",
                    "1\n",
                    "1.0",
                    "1.",
                    "1e3",
                    "１",
                    "--1",
                    "1-",
                    "1L",
                    None,
                ]
            ),
        ),
        (
            lambda text: strict_integer(text, "int"),
            {"2147483647": 2**31 - 1, "2147483648": None},
        ),
        (
            entity_number,
            {
                "Q042": 42,
                "Q42\n": None,
                "q42": None,
                "Q": None,
                "Q-1": None,
                "Q" + "1" * 19: None,
            },
        ),
        (
            signed_year,
            {"-0310-04": -310, "+1952-": 1952, "1952-01": None, "+1952": None},
        ),
        (
            lambda text: parse_compact_date(text).cast("string"),
            {"20240229": "2024-02-29", "20230229": None, "00000101": None},
        ),
    ],
)
def test_parsers_return_null_for_malformed_input(spark, function, cases):
    assert apply_to_cases(spark, function, cases) == cases


def test_labels_are_unquoted_and_unescaped(spark):
    # All lines are synthetic, and some are deliberately malformed.
    labels = {
        '"a, b"': "a, b",
        r'"say \"hi\""': 'say "hi"',
        '"""x"""': '"x"',
        r"a\,b,c": "a,b",
        'a""b': 'a""b',
        r"\N": None,
    }
    labels |= {
        r'"\N"': None,
        r"\\N": r"\N",
        "NA": "NA",
        "": "",
        r"\t\Z\y": "\t\x1ay",
        '"a"b,c': "a",
    }
    malformed_labels = ['"open', '"open""', "end\\", r'"end\"']
    lines_df = lines_of(
        spark,
        "label.csv",
        [f"{n},{text}" for n, text in enumerate([*labels, *malformed_labels])],
    )
    accepted_df = files.get_accepted_rows(lines_df, files.LABELS, scope=[])
    assert collect_sorted(accepted_df, "qid", "label_text") == list(
        enumerate(labels.values())
    )
    assert collect_sorted(
        files.get_rejected_lines(lines_df, files.LABELS), "problem"
    ) == [("bad_label",)] * len(malformed_labels)


def test_arbitrary_labels_round_trip(spark):
    rng = random.Random(5)
    labels = [
        "".join(rng.choices('\\",Ntn0 \t\n\r\0\b\x1aé\U0001f600$', k=rng.randrange(9)))
        for _ in range(500)
    ]
    rows = list(enumerate([*labels, None, r"\N", '\\"' * 100_000]))
    lines_df = files.format_lines(
        create_small_df(spark, rows, "qid bigint, label_text string"), files.LABELS
    )
    assert lines_df.filter("value RLIKE '[\\n\\r]'").isEmpty()
    assert (
        collect_sorted(
            files.parse_lines(lines_df.toDF("line_text"), files.LABELS),
            "qid",
            "label_text",
        )
        == rows
    )


def test_rejected_lines_are_quarantined_unmodified(spark, tmp_path):
    lines_df = lines_of(
        spark,
        "parsed/20240101/human.csv",
        ["1,701,x,2", " 2,701,1950,1", "01,702,1950,1", ""],
    )
    loaded_dfs = files.load_dated_files(
        lines_df, [files.PEOPLE], str(tmp_path / "quarantine")
    )
    assert collect_sorted(loaded_dfs[files.PEOPLE]) == [("20240101", 1, 701, None, 2)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted(quarantine_df, "line_no", "line_text", "problem") == [
        (2, " 2,701,1950,1", "bad_key"),
        (4, "", "bad_key"),
    ]


def test_read_tsv_maps_columns_by_header_and_constants_take_precedence(spark):
    lines_df = lines_of(
        spark, "list.tsv", ["lang\tcode\tcode", "fr\tNA\tsecond\textra", "\t", "de"]
    )
    records_df = read_tsv(
        lines_df,
        {"src": "code", "lang": "lang", "note": "absent"},
        {"lang": "en", "note": "n"},
    )
    assert collect_sorted(records_df) == [
        (2, "NA", "en", "n"),
        (3, None, "en", "n"),
        (4, None, "en", "n"),
    ]
    with pytest.raises(InputError, match="list.tsv lacks Code"):
        read_tsv(lines_df, {"src": "Code"})
    with pytest.raises(InputError, match="absent or empty"):
        read_tsv(lines_df.limit(0), {"src": "code"})


def test_bridge_and_label_lists_are_parsed_into_typed_columns(spark):
    link_lines_df = lines_of(
        spark, "links.tsv", ["sitelink\thuman", "a\t1", "a\t01", "b\tx", "\t2"]
    )
    assert collect_sorted(
        parse_snapshot_list(
            link_lines_df,
            "human_sitelink",
            {"human_id": "human", "sitelink": "sitelink"},
        )
    ) == [(1, "a")]
    label_lines_df = lines_of(
        spark, "labels.tsv", ["id\tlabel\tlang", "1\tun\tfr", "2\tdeux", "x\ty\tfr"]
    )
    assert collect_sorted(
        parse_label_list(label_lines_df), "qid", "label_text", "lang"
    ) == [(1, "un", "fr")]


def test_landing_numbers_lines_across_partitions_and_lists_empty_files(spark, tmp_path):
    landing = write_landing(
        spark,
        tmp_path / "a [b]",
        {"big.csv": [f"{n:050d}" for n in range(60_000)], "sub/empty.csv": []},
    )
    assert collect_sorted(landing.listing()) == [("big.csv",), ("sub/empty.csv",)]
    assert (
        collect_sorted(landing.listing("sub")) == [("sub/empty.csv",)]
        and landing.listing("absent").isEmpty()
    )
    assert landing.text("big.csv").rdd.getNumPartitions() > 1
    assert collect_sorted(landing.lines("big.csv"), "line_no", "int(line_text)") == [
        (n + 1, n) for n in range(60_000)
    ]
    assert landing.lines("sub/empty.csv").isEmpty()


def test_expired_folder_can_be_cleared_unless_used_by_in_progress_fill(spark, odd_dir):
    fills = TableFolder(spark, odd_dir).fills()
    expiry_df = get_folder_expiry(
        validate_dump_folders(spark, odd_dir), fills, date(2024, 5, 9), keep_days=10
    )
    assert collect_sorted(
        expiry_df, "folder", "string(keep_until)", "is_in_use", "can_clear"
    ) == [
        ("parsed/20240415", "2024-04-25", False, True),
        ("parsed/20240422", "2024-05-02", True, False),
        ("parsed/20240429", "2024-05-09", False, False),
        ("parsed/20240429/trial", "2024-05-09", False, False),
        ("parsed/20240506", "2024-05-16", True, False),
        ("parsed/20240601/trial", "2024-06-11", False, False),
    ]
    assert (
        collect_sorted(parser_output_expiry(spark, odd_dir), "can_clear")
        == [(False,)] * 6
    )


@pytest.mark.parametrize(
    "entries", [[], [(100, 'a "b"\\\n}'), (9, None), (30, "Ünï \U0001f600")]]
)
def test_json_map_is_written_as_single_object_sorted_by_key(spark, tmp_path, entries):
    path = str(tmp_path / "map")
    write_json_map(
        create_small_df(spark, entries, "id bigint, label string").repartition(3), path
    )
    (part_file,) = Path(path).glob("part-*")
    expected = [(str(key), value) for key, value in sorted(entries)]
    assert list(json.loads(part_file.read_text(encoding="utf-8")).items()) == expected
    assert dict(collect_sorted(read_json_map(spark, path))) == dict(expected)


def test_label_files_are_plain_text_and_never_overwrite_existing_output(
    spark, tmp_path
):
    rows = [(1, ' "x", \\ ', "en"), (2, None, "fr")]
    labels_df = create_small_df(
        spark, rows, "qid bigint, label_text string, lang string"
    )
    path = tmp_path / "labels"
    write_label_files(labels_df, str(path))
    (english_file,) = path.glob("language=en/part-*")
    assert english_file.read_text() == 'id\tlabel\tlang\n1\t "x", \\ \ten\n'
    assert collect_sorted(read_label_files(spark, str(path))) == rows
    with pytest.raises(AnalysisException):
        write_label_files(labels_df, str(path))
