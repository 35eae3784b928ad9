"""Parsers for the manually maintained lists: projects, the label catalog, country exports and people."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.functions.escapes import NULL_MARKER
from gapcube.functions.ids import content_id
from gapcube.functions.text import strict_integer, parse_entity_number
from gapcube.model import BRIDGED_PROPERTIES
from gapcube.operators.keyed import first_per_key, union_by_name
from gapcube.schemas import SCHEMAS
from gapcube.sources.landing import Landing
from gapcube.sources.tsv import read_tsv

# List file paths, relative to the landing root.
PROJECT_LIST = "catalog/project.tsv"
COUNTRY_CODE_LIST = "catalog/country_iso.tsv"
GENDER_LIST = "catalog/gender_labels.tsv"
COUNTRY_EXPORTS = {
    "en": "catalog/country_export_en.tsv",
    "fr": "catalog/country_export_fr.tsv",
}
PEOPLE_LIST = "import/people.tsv"

# Mappings from table column name to TSV header name.
PROJECT_COLUMNS = {
    "code": "code",
    "project_type": "type",
    "label_text": "label",
    "url": "url",
}
PEOPLE_COLUMNS = {
    "qid": "id",
    "gender": "gender",
    "year_of_birth": "birthyear",
    "sitelink_count": "sitelinks",
}
LABEL_COLUMNS = {"qid": "id", "label_text": "label", "lang": "lang"}
BRIDGE_COLUMNS = {
    prop.bridge: {"human_id": "human", prop.column: prop.column}
    for prop in BRIDGED_PROPERTIES
}

# Required header columns per list, for a catalog refresh and a seed load respectively.
CATALOG_HEADERS = {
    PROJECT_LIST: list(PROJECT_COLUMNS.values()),
    GENDER_LIST: ["id", "label", "lang", "type"],
    COUNTRY_CODE_LIST: list(LABEL_COLUMNS.values()),
}
SEED_HEADERS = {
    PEOPLE_LIST: list(PEOPLE_COLUMNS.values()),
    **{
        f"import/{bridge}.tsv": list(columns.values())
        for bridge, columns in BRIDGE_COLUMNS.items()
    },
}

# The export column that holds two-letter country codes, and the pseudo-language they are stored under.
ISO_LANG = "iso_3166_1"


def parse_project_list(
    lines: DataFrame,
    columns: Mapping[str, str] = PROJECT_COLUMNS,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the first record per project code, with its ``line_no`` and a ``project_id`` derived from the code.

    The ID depends only on the code, so stored IDs remain stable when the list is reordered or extended.
    """
    records = read_tsv(lines, columns, constants).filter("code IS NOT NULL")
    return first_per_key(records, ["code"], ["line_no"]).withColumn(
        "project_id", content_id("code")
    )


def label_catalog(landing: Landing) -> DataFrame:
    """Combine project, country-code and gender labels, keeping the first per ``label_type``, ``src`` and ``lang``."""
    label_columns = {"src": "id", "lang": "lang", "label_text": "label"}
    sources = [
        (
            PROJECT_LIST,
            {"src": "code", "label_text": "label"},
            {"label_type": "project", "lang": "en"},
        ),
        (COUNTRY_CODE_LIST, label_columns, {"label_type": "iso_3166"}),
        (GENDER_LIST, label_columns | {"label_type": "type"}, {}),
    ]
    key = list(SCHEMAS["label_catalog"].key)
    records = union_by_name(
        read_tsv(landing.lines(path), columns, constants | {"list_no": list_no})
        for list_no, (path, columns, constants) in enumerate(sources)
    )
    return first_per_key(
        records.dropna(subset=key), key, ["list_no", "line_no"]
    ).select(*key, "label_text")


def country_labels(
    exports: Mapping[str, DataFrame], code_lang: str = "en"
) -> DataFrame:
    """Parse query-service exports, keyed by language, into ``qid``, ``label_text`` and ``lang``.

    The export for ``code_lang`` also provides each country's two-letter code.
    """
    label_dfs = []
    for lang, lines in exports.items():
        columns = {"uri": "country", "label_text": "countryLabel"} | (
            {"code": ISO_LANG} if lang == code_lang else {}
        )
        records = read_tsv(lines, columns, {"lang": lang}).withColumn(
            "qid", parse_entity_number("uri")
        )
        label_dfs.append(records.select("qid", "label_text", "lang"))
        if lang == code_lang:
            records_with_code = records.filter("code IS NOT NULL")
            label_dfs.append(
                records_with_code.selectExpr(
                    "qid", "code AS label_text", f"'{ISO_LANG}' AS lang"
                )
            )
    return union_by_name(label_dfs).filter("qid IS NOT NULL")


def parse_label_list(lines: DataFrame) -> DataFrame:
    """Parse a list of ``id``, ``label`` and ``lang`` into a label batch, using the line number as ``load_seq``."""
    records = read_tsv(lines, LABEL_COLUMNS)
    typed_df = records.withColumn("qid", strict_integer("qid")).withColumnRenamed(
        "line_no", "load_seq"
    )
    return typed_df.dropna(subset=["qid", "lang"])


def parse_snapshot_list(
    lines: DataFrame, table: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse a list into typed rows of a per-fill table, without the fill ID, keeping the entire first row per key.

    A line is dropped if any key column is missing, is an invalid integer, or equals the parser's null marker.
    """
    schema = SCHEMAS[table]
    key = list(schema.key[1:])

    def cast_column(name: str) -> Column:
        data_type = schema.columns[name]
        return (
            F.nullif(name, F.lit(NULL_MARKER))
            if data_type == "string"
            else strict_integer(name, data_type)
        )

    records = (
        read_tsv(lines, columns)
        .withColumns({name: cast_column(name) for name in columns})
        .dropna(subset=key)
    )
    return first_per_key(records, key, ["line_no"]).drop("line_no")
