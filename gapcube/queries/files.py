"""Queries that discover, validate and load files in the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.operators.keyed import union_by_name
from gapcube.plans.parse import (
    ParsedDump,
    extract_person_properties,
    parse_complete_dumps,
)
from gapcube.plans.retention import RETENTION_DAYS
from gapcube.queries.jobs import RUN_DATE
from gapcube.reports.properties import get_person_properties, compute_property_coverage
from gapcube.scratch import scratch_path, write_table
from gapcube.session import create_small_df
from gapcube.sources.landing import (
    FolderLanding,
    TableLanding,
    summarize_dump_dates,
    get_folder_expiry,
    get_folder_status,
)
from gapcube.sources.list_checks import get_list_status
from gapcube.sources.lists import CATALOG_HEADERS, SEED_HEADERS
from gapcube.sources.snapshot_files import (
    LABEL_LANG,
    LABELS,
    LAYOUTS,
    PAIR_LAYOUTS,
    PEOPLE,
    FileLayout,
    find_invalid_lines,
    load_dated_files,
    parse_lines,
)
from gapcube.sources.tables import TableFolder

_PARSED_LINE_SCHEMA = """file_path string, target string, qid bigint, field_value string,
                  gender bigint, year_of_birth int, sitelink_count int"""


def discover_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with a usable upstream dump, flagging the new ones and the next one to load."""
    tables = TableFolder(spark, data_dir)
    return summarize_dump_dates(TableLanding(tables).listing(), tables.fills())


def validate_dump_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each parser output folder has all six files, and which folder is loaded when no date is given."""
    tables = TableFolder(spark, data_dir)
    return get_folder_status(TableLanding(tables).listing(), tables.read("file_line"))


def validate_hand_kept_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence, missing columns and size of each catalog and seed list."""
    return get_list_status(
        TableLanding(TableFolder(spark, data_dir)), CATALOG_HEADERS | SEED_HEADERS
    )


def parser_output_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and expiry date of each dated parser output folder, and whether it can be deleted."""
    fills = TableFolder(spark, data_dir).fills()
    return get_folder_expiry(
        validate_dump_folders(spark, data_dir), fills, RUN_DATE, RETENTION_DAYS
    )


def parse_entity_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every complete JSON dump into its six files and return their lines as parsed by the loader."""
    output = FolderLanding(spark, scratch_path(spark, "landing"))
    dumps = parse_complete_dumps(TableFolder(spark, data_dir).read("dump_line"), output)
    parsed_dfs = [
        _read_parsed_lines(output, dump, layout)
        for dump in dumps
        if dump.folder
        for layout in LAYOUTS
    ]
    return union_by_name([create_small_df(spark, [], _PARSED_LINE_SCHEMA), *parsed_dfs])


def person_property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the properties of each person in every complete dump, and report each property's coverage by gender."""
    people = extract_person_properties(TableFolder(spark, data_dir).read("dump_line"))
    return compute_property_coverage(
        people,
        write_table(
            get_person_properties(people), scratch_path(spark, "person_property")
        ),
    )


def load_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people in every dated folder as typed rows, deduplicated by keeping each person's first line."""
    return _load_layouts(spark, data_dir, PEOPLE)[PEOPLE]


def load_bridge_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct sitelinks, citizenships, occupations and hierarchy edges in every dated folder."""
    return union_by_name(
        df.toDF("folder", "owner_id", "value").selectExpr(
            "folder",
            f"'{layout.name}' AS target",
            "owner_id",
            "string(value) AS pair_value",
        )
        for layout, df in _load_layouts(spark, data_dir, *PAIR_LAYOUTS).items()
    )


def load_label_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the English labels in every dated folder, unquoted and unescaped, keeping each entity's first line."""
    return _load_layouts(spark, data_dir, LABELS)[LABELS].selectExpr(
        "folder", "qid", f"'{LABEL_LANG}' AS lang", "label_text"
    )


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the people, bridge and hierarchy files that a load would drop or repair, with the reason."""
    return find_invalid_lines(TableFolder(spark, data_dir).read("file_line"))


def _load_layouts(
    spark: SparkSession, data_dir: str, *layouts: FileLayout
) -> dict[FileLayout, DataFrame]:
    return load_dated_files(
        TableFolder(spark, data_dir).read("file_line"),
        layouts,
        scratch_path(spark, "quarantine"),
    )


def _read_parsed_lines(
    landing: FolderLanding, dump: ParsedDump, layout: FileLayout
) -> DataFrame:
    id_field, *value_fields = layout.fields
    value_exprs = (
        value_fields
        if layout == PEOPLE
        else [f"string({value_fields[0]}) AS field_value"]
    )
    lines = landing.text(f"{dump.folder}/{layout.file_name}").toDF("line_text")
    records = parse_lines(lines, layout).selectExpr(
        f"'{layout.name}' AS target", f"{id_field} AS qid", *value_exprs
    )
    return records.withColumn("file_path", F.lit(dump.file_path))
