"""Layouts, readers and writer for the six headerless CSV files of a snapshot.

Readers take a batch or streaming DataFrame of lines. This preserves each line's position, used to keep
the first line per key, and its raw text, which is quarantined if the line is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.functions.escapes import (
    NULL_MARKER,
    decode_label,
    encode_label,
    is_complete_label,
)
from gapcube.functions.text import strict_integer
from gapcube.operators.keyed import first_per_key, union_by_name
from gapcube.schemas import SCHEMAS
from gapcube.scratch import materialize_counting
from gapcube.sizing import get_task_count, tasks_sized_for

LINE_COLUMNS = ["file_path", "line_no", "line_text"]

# The parser writes English labels only.
LABEL_LANG = "en"


@dataclass(frozen=True)
class FileLayout:
    """The ordered ``fields`` of a file. The first ``key_length`` fields form the key of a row in ``table``."""

    name: str
    table: str
    fields: tuple[str, ...]
    key_length: int

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def key(self) -> list[str]:
        return list(self.fields[: self.key_length])


PEOPLE = FileLayout(
    "human", "human", ("qid", "gender", "year_of_birth", "sitelink_count"), 1
)
COUNTRIES = FileLayout("human_country", "human_country", ("human_id", "country"), 2)
OCCUPATIONS = FileLayout(
    "human_occupation", "human_occupation", ("human_id", "occupation"), 2
)
SITELINKS = FileLayout("human_sitelink", "human_sitelink", ("human_id", "sitelink"), 2)
LABELS = FileLayout("label", "entity_label", ("qid", "label_text"), 1)
PARENTS = FileLayout(
    "occupation_parent", "occupation_parent", ("occupation", "parent"), 2
)

LAYOUTS = (PEOPLE, COUNTRIES, OCCUPATIONS, SITELINKS, LABELS, PARENTS)
PAIR_LAYOUTS = (COUNTRIES, OCCUPATIONS, SITELINKS, PARENTS)
FILE_NAMES = [layout.file_name for layout in LAYOUTS]


def filter_dated_lines(lines: DataFrame, *layouts: FileLayout) -> DataFrame:
    """Return the lines of ``parsed/<eight digits>/<file>`` for the given layouts, adding the digits as ``folder``."""
    # The suffix filter is pushed down to the Parquet reader, which skips the row groups of other files.
    suffix_filter = " OR ".join(
        f"endswith(file_path, '/{layout.file_name}')" for layout in layouts
    )
    dated_lines = lines.filter(suffix_filter).filter(
        F.col("file_path").rlike(r"\Aparsed/[0-9]{8}/[^/]*\z")
    )
    return dated_lines.selectExpr("*", "substring(file_path, 8, 8) AS folder")


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each line into the layout's typed fields and add the ``problem`` and ``flaw`` validation columns.

    A ``problem`` ('bad_key' or 'bad_label') rejects the line. A ``flaw`` is recoverable: for 'field_count',
    missing fields become null and extra fields are ignored; for 'bad_value', the value becomes null.
    """
    if layout == LABELS:
        split_df = lines.selectExpr("*", "split(line_text, ',', 2) AS fields")
        values = [strict_integer(_field(0)), decode_label(_field(1))]
        is_bad_label = ~is_complete_label(_field(1))
        flaw_sql = "string(NULL)"
    else:
        split_df = lines.selectExpr("*", "split(line_text, ',') AS fields")
        column_types = SCHEMAS[layout.table].columns
        values = [
            _typed_field(index, column_types[name])
            for index, name in enumerate(layout.fields)
        ]
        bad_value_sql = " OR ".join(
            f"({name} IS NULL AND {_field_present_sql(index)})"
            for index, name in enumerate(layout.fields)
        )
        flaw_sql = f"CASE WHEN size(fields) != {len(values)} THEN 'field_count' WHEN {bad_value_sql} THEN 'bad_value' END"
        is_bad_label = F.lit(False)
    null_key_sql = " OR ".join(f"{name} IS NULL" for name in layout.key)
    # Catalyst would inline plain column expressions into every filter that references them. Wrapping
    # them in a single-row generator ensures that each line is split and matched only once.
    typed_columns = F.inline(F.array(F.struct(*values, is_bad_label))).alias(
        *layout.fields, "bad_label"
    )
    return split_df.select("*", typed_columns).selectExpr(
        "* EXCEPT (fields, bad_label)",
        f"CASE WHEN {null_key_sql} THEN 'bad_key' WHEN bad_label THEN 'bad_label' END AS problem",
        f"{flaw_sql} AS flaw",
    )


def get_accepted_rows(
    lines: DataFrame, layout: FileLayout, scope: Sequence[str] = ("folder",)
) -> DataFrame:
    """Return the fields and ``line_no`` of the first non-rejected line per ``scope`` and key."""
    valid_df = (
        parse_lines(lines, layout)
        .filter("problem IS NULL")
        .select(*scope, *layout.fields, "line_no")
    )
    return first_per_key(valid_df, [*layout.key, *scope], ["line_no"])


def get_rejected_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the raw rejected lines with their ``problem``. A cheap regex prefilter skips most valid lines."""
    candidate_lines = lines.filter(
        ~F.col("line_text").rlike(_valid_line_pattern(layout))
    )
    return (
        parse_lines(candidate_lines, layout)
        .filter("problem IS NOT NULL")
        .select(*LINE_COLUMNS, "problem")
    )


def load_dated_files(
    lines: DataFrame, layouts: Sequence[FileLayout], quarantine_path: str
) -> dict[FileLayout, DataFrame]:
    """Return typed rows per layout from all dated folders, writing rejects to a new table at ``quarantine_path``."""
    lines_by_layout = {layout: filter_dated_lines(lines, layout) for layout in layouts}
    union_by_name(
        get_rejected_lines(df, layout) for layout, df in lines_by_layout.items()
    ).write.parquet(quarantine_path)
    return {
        layout: get_accepted_rows(df, layout).select("folder", *layout.fields)
        for layout, df in lines_by_layout.items()
    }


def find_invalid_lines(
    lines: DataFrame, layouts: Sequence[FileLayout] = (PEOPLE, *PAIR_LAYOUTS)
) -> DataFrame:
    """Return every line in the dated folders' files that a load would drop or repair.

    ``problem`` is the first match among 'bad_key', 'repeated_key', 'field_count' and 'bad_value'.
    Duplicate keys are found by aggregation and joined back, because a window would send all rows of a hot
    key to one task. If there are few duplicate keys they are broadcast, so the lines and their text are not
    shuffled. The lines are counted first to bound the number of keys per task.
    """
    key = ["owner", "member", "file_path"]
    parsed_df = union_by_name(
        parse_lines(filter_dated_lines(lines, layout), layout).select(
            *LINE_COLUMNS,
            F.col(layout.key[0]).alias("owner"),
            F.concat_ws(",", *layout.key[1:]).alias("member"),
            "problem",
            "flaw",
        )
        for layout in layouts
    )
    key_stats = (
        parsed_df.filter("problem IS NULL")
        .groupBy(*key)
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("copies"))
    )
    line_count = lines.count()
    with tasks_sized_for(lines.sparkSession, line_count):
        duplicate_keys, duplicate_key_count = materialize_counting(
            key_stats.filter("copies > 1")
        )
    if get_task_count(duplicate_key_count) == 1:
        joined_df = parsed_df.join(F.broadcast(duplicate_keys), key, "left")
    else:
        joined_df = _join_first_line_numbers(parsed_df, duplicate_keys, key, line_count)
    problem_sql = (
        "coalesce(problem, IF(line_no > first_line, 'repeated_key', flaw)) AS problem"
    )
    return joined_df.selectExpr(*LINE_COLUMNS, problem_sql).filter(
        "problem IS NOT NULL"
    )


def format_lines(df: DataFrame, layout: FileLayout) -> DataFrame:
    """Serialize rows as lines of the layout's file, in a single ``value`` column."""
    encoded_fields = [
        encode_label(df[name]) if name == "label_text" else df[name].cast("string")
        for name in layout.fields
    ]
    return df.select(
        F.array_join(F.array(*encoded_fields), ",", NULL_MARKER).alias("value")
    )


def _join_first_line_numbers(
    parsed_df: DataFrame, repeated: DataFrame, key: list[str], size: int
) -> DataFrame:
    """Add each duplicate key's ``first_line`` to the non-rejected lines when ``repeated`` is too large to broadcast.

    The few hot keys that would skew a task are still broadcast. Their lines and the rejected lines need nothing from
    the shuffle join, so they are salted with their line number and any accidental matches are ignored.
    """
    num_partitions = get_task_count(size)
    join_key = ["slot", *key[1:]]
    hot_keys = repeated.filter(f"copies > {size // num_partitions // 8}").selectExpr(
        *key, "first_line AS known"
    )
    salted_df = parsed_df.join(F.broadcast(hot_keys), key, "left").selectExpr(
        "*", f"IF(problem IS NULL AND known IS NULL, {key[0]}, line_no) AS slot"
    )
    first_lines = (
        repeated.withColumnRenamed(key[0], "slot")
        .repartition(num_partitions, *join_key)
        .hint("shuffle_hash")
    )
    joined_df = salted_df.repartition(num_partitions, *join_key).join(
        first_lines, join_key, "left"
    )
    return joined_df.withColumn("first_line", F.coalesce("known", "first_line"))


def _valid_line_pattern(layout: FileLayout) -> str:
    """Return a regex that matches nearly all accepted lines and never a rejected one."""
    int_pattern = "[0-9]{1,18}"
    string_pattern = r'[^,"\\]++'
    column_types = SCHEMAS[layout.table].columns
    checked_fields = layout.fields if layout == LABELS else layout.key
    return (
        r"\A"
        + ",".join(
            string_pattern if column_types[name] == "string" else int_pattern
            for name in checked_fields
        )
        + r"(?:,|\z)"
    )


def _field(index: int) -> Column:
    return F.expr(f"get(fields, {index})")


def _field_present_sql(index: int) -> str:
    return f"get(fields, {index}) NOT IN ('', r'{NULL_MARKER}')"


def _typed_field(index: int, data_type: str) -> Column:
    if data_type == "string":
        return F.when(F.expr(_field_present_sql(index)), _field(index))
    return strict_integer(_field(index), data_type)
