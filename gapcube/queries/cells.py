"""Queries that build and search the grouping and cell dictionaries.

A cell is a gender combined with values for at most two of project, citizenship and year of birth. It is added to
the dictionary once it appears in any fill's counts, which requires at least five people for two dimensions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gapcube.model import (
    BIRTH_YEAR,
    CITIZENSHIP,
    EVERYONE,
    GENDER,
    PROJECT,
    WITH_ARTICLE,
    CubeSpec,
)
from gapcube.operators.cube import cube
from gapcube.operators.dictionaries import (
    cells_to_long,
    cells_to_wide,
    distinct_cells,
    offered_groupings,
)
from gapcube.operators.lookups import (
    WILDCARD,
    PositionalLookup,
    PropertyLookup,
    CubeSlice,
    count_slices,
    find_by_position,
    find_by_property,
)
from gapcube.operators.projects import with_project
from gapcube.plans.cells import register_cells, unknown_cells
from gapcube.plans.metrics import register_property_sets
from gapcube.plans.projects import register_new_projects
from gapcube.schemas import SCHEMAS
from gapcube.scratch import materialize, scratch_path, write_table
from gapcube.sources.landing import LineLanding
from gapcube.sources.tables import TableFolder, Tables
from gapcube.sources.warehouse import Warehouse

CELL_COLUMNS = ["gender", "sitelink", "country", "year_of_birth"]
LONG_FORM_COLUMNS = ["aggregation_order", "property_id", "cell_value"]

# The cells of any narrower population are a subset of those of EVERYONE, so one population is enough.
CELL_CUBE_SPEC = CubeSpec(populations=(EVERYONE,))


def property_set_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every grouping that at least one fill has data for, and return the dictionary in long form."""
    warehouse = Warehouse.working_copy(TableFolder(spark, data_dir))
    register_property_sets(warehouse, offered_groupings(warehouse))
    return (
        warehouse.read("property_set_long")
        .join(warehouse.read("property_set"), "properties_id")
        .select(
            "properties",
            "property_order",
            "property_id",
            "properties_len",
            "first_fill_id",
            "properties_id",
        )
    )


def cell_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cells of all fills and return them with their stable ids."""
    warehouse = _build_warehouse_with_cells(TableFolder(spark, data_dir))
    columns = [
        *CELL_COLUMNS,
        "properties",
        "aggregations",
        "aggregations_len",
        "first_fill_id",
        "aggregations_id",
    ]
    return warehouse.read("cell").select(*columns)


def cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary in long form: one integer-encoded row per cell and property, with projects as ids."""
    long_df = _build_long_form(TableFolder(spark, data_dir)).select(
        *CELL_COLUMNS, *LONG_FORM_COLUMNS, "aggregations_id"
    )
    return write_table(long_df, scratch_path(spark, "cell_long"))


def cells_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long form back to wide rows for the project and project-by-citizenship groupings."""
    tables = TableFolder(spark, data_dir)
    long_df = SCHEMAS["cell_long"].conform(_build_long_form(tables))
    return cells_to_wide(
        long_df,
        tables.read("wiki_project"),
        [(GENDER, PROJECT), (GENDER, PROJECT, CITIZENSHIP)],
    )


def adopt_new_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cells of all fills, then any newly listed projects. Return each project cell's stored project id.

    The ``outcome`` column indicates whether that id was 'kept', has been 'repaired', or is still 'unknown'.
    """
    source = TableFolder(spark, data_dir)
    warehouse = _build_warehouse_with_cells(source)
    register_new_projects(warehouse, LineLanding(source))
    encoded_df = warehouse.read("cell").join(
        warehouse.read("cell_long"), "aggregations_id"
    )
    cells = with_project(
        encoded_df.filter(f"property_id = {PROJECT.id}"),
        source.read("wiki_project"),
        "true AS was_known",
    )
    outcome = "CASE WHEN was_known THEN 'kept' WHEN cell_value IS NULL THEN 'unknown' ELSE 'repaired' END"
    return cells.selectExpr(
        *CELL_COLUMNS, "cell_value AS project_id", f"{outcome} AS outcome"
    )


def lookup_cells_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four positional cell lookups in a single scan."""
    requests = {
        "project": PositionalLookup(["velanwiki"]),
        "second": PositionalLookup([WILDCARD, "1950"], bias_value=702),
        "first": PositionalLookup(["1950"]),
        "miss": PositionalLookup(["nowherewiki"]),
    }
    cells = _candidate_cells(TableFolder(spark, data_dir), requests.values())
    return find_by_position(cells, requests).select(
        "request_name", *CELL_COLUMNS, "aggregations"
    )


def lookup_cells_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three cell lookups by property and value, and return all long-form rows of each match."""
    requests = {
        "project": PropertyLookup({PROJECT: "velanwiki"}),
        "country": PropertyLookup(
            {PROJECT: WILDCARD, CITIZENSHIP: 1950}, bias_value=702
        ),
        "year": PropertyLookup({BIRTH_YEAR: "1950"}),
    }
    tables = TableFolder(spark, data_dir)
    matches = find_by_property(
        _candidate_cells(tables, requests.values()),
        tables.read("wiki_project"),
        requests,
    )
    return matches.select("request_name", *CELL_COLUMNS, *LONG_FORM_COLUMNS)


def lookup_cells_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published counts of people with an article for cells with a birth year from 1900 to 1999."""
    spec = CubeSpec(populations=(WITH_ARTICLE,))
    birth_year_filter = {BIRTH_YEAR: lambda year: year.between(1900, 1999)}
    slices = [
        CubeSlice(grouping, birth_year_filter)
        for grouping in spec.groupings
        if BIRTH_YEAR in grouping
    ]
    return count_slices(TableFolder(spark, data_dir).published(), spec, slices).drop(
        "population_id"
    )


def _build_warehouse_with_cells(source: Tables) -> Warehouse:
    warehouse = Warehouse.working_copy(source)
    register_cells(
        warehouse,
        unknown_cells(warehouse, materialize(cube(warehouse, CELL_CUBE_SPEC))),
    )
    return warehouse


def _candidate_cells(
    tables: Tables, requests: Iterable[PositionalLookup | PropertyLookup]
) -> DataFrame:
    slices = [
        cube_slice
        for request in requests
        for cube_slice in request.slices(CELL_CUBE_SPEC.groupings)
    ]
    return distinct_cells(count_slices(tables, CELL_CUBE_SPEC, slices))


def _build_long_form(tables: Tables) -> DataFrame:
    return cells_to_long(
        distinct_cells(cube(tables, CELL_CUBE_SPEC)), tables.read("wiki_project")
    )
