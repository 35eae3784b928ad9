"""Label queries: the project list, the label catalog, front-end exports and class member lists."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.model import GENDER_IDENTITY_CLASS, OCCUPATION_CLASS
from gapcube.operators.claims import get_labelled_members, get_current_countries
from gapcube.operators.keyed import union_by_name
from gapcube.plans.labels import export_maps, refresh_catalog
from gapcube.reports.audits import find_unlabeled_values
from gapcube.scratch import scratch_path, write_table
from gapcube.sources.exports import read_json_map, read_label_files, write_label_files
from gapcube.sources.landing import LineLanding, TableLanding
from gapcube.sources.lists import (
    COUNTRY_EXPORTS,
    PROJECT_COLUMNS,
    PROJECT_LIST,
    country_labels,
    parse_project_list,
)
from gapcube.sources.tables import TableFolder
from gapcube.sources.warehouse import Warehouse


def load_project_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained project TSV into a table by header name, adding a language and generated IDs."""
    lines_df = TableLanding(TableFolder(spark, data_dir)).lines(PROJECT_LIST)
    projects_df = parse_project_list(lines_df, PROJECT_COLUMNS, {"lang": "en"})
    columns = ["code", "project_id", "project_type", "label_text", "url", "lang"]
    return write_table(
        projects_df.select(*columns), scratch_path(spark, "wiki_project")
    )


def refresh_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a working copy's project table and label catalog from the TSV lists and return the catalog."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(source)
    refresh_catalog(warehouse, LineLanding(source))
    return warehouse.read("label_catalog")


def normalize_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw country exports to label files for each language and for ISO codes, then read them back."""
    landing = TableLanding(TableFolder(spark, data_dir))
    path = scratch_path(spark, "country_labels")
    write_label_files(
        country_labels(
            {lang: landing.lines(file) for lang, file in COUNTRY_EXPORTS.items()}
        ),
        path,
    )
    return read_label_files(spark, path)


def export_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the front end's project and country maps as JSON objects, and read their entries back."""
    paths = export_maps(TableFolder(spark, data_dir), scratch_path(spark, "label_maps"))
    return union_by_name(
        read_json_map(spark, path).selectExpr(f"'{name}' AS map_name", "*")
        for name, path in paths.items()
    )


def current_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return present-day countries with their two-letter ISO codes, ordered by French label."""
    tables = TableFolder(spark, data_dir)
    return get_current_countries(
        tables.read("entity_claim"), tables.read("entity_label"), "fr"
    )


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct instances of the occupation (French labels) and gender identity (English labels) classes."""
    tables = TableFolder(spark, data_dir)
    claims_df = tables.read("entity_claim")
    labels_df = tables.read("entity_label")
    class_specs = {
        "occupation": (OCCUPATION_CLASS, "fr"),
        "gender": (GENDER_IDENTITY_CLASS, "en"),
    }
    return union_by_name(
        get_labelled_members(claims_df, labels_df, class_id, lang).selectExpr(
            f"'{name}' AS class_name", "*"
        )
        for name, (class_id, lang) in class_specs.items()
    )


def missing_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genders, countries and occupations whose English or French label is missing or blank."""
    return find_unlabeled_values(TableFolder(spark, data_dir), ["en", "fr"])
