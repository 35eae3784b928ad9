"""Lookups for cube cells and stored metrics.

Cells store their values as typed columns, so every lookup is a filter and any number of requests
can share a single scan. Lookups never insert into a dictionary.

When no dictionary is stored, only the cube slices that a request can match are aggregated. The result is
exact, because a cell's total depends only on the person and bridge rows that have that cell's values.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, methodcaller, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.errors import UnknownPropertySetError
from gapcube.functions.collections import translate
from gapcube.model import (
    GENDER,
    POPULATIONS,
    PROJECT,
    CubeSpec,
    Grouping,
    Population,
    Property,
    grouping_name,
)
from gapcube.operators.cube import cube
from gapcube.operators.dictionaries import PROPERTY_ORDER, cells_to_long
from gapcube.operators.keyed import union_by_name
from gapcube.operators.projects import with_project
from gapcube.operators.snapshots import describe_fills
from gapcube.sources.tables import Tables

# Matches any value. ``None`` is also treated as a wildcard.
WILDCARD = "all"

# A literal to match, a wildcard, or a function that builds a predicate (such as a range check) from the column.
ValueFilter = str | int | None | Callable[[Column], Column]


class CubeSlice(NamedTuple):
    """The cells of one grouping that match the property filters in ``values``."""

    grouping: Grouping
    values: Mapping[Property, ValueFilter]

    def condition(self, properties: Iterable[Property]) -> Column:
        """Return the slice's filter condition for the given properties."""
        return reduce(
            and_,
            (value_matches(prop, self.values.get(prop)) for prop in properties),
            F.lit(True),
        )


@dataclass(frozen=True)
class PositionalLookup:
    """Match cells whose n-th value equals the n-th item of ``values`` as a string, regardless of property.

    Cells with additional dimensions also match unless ``exact`` is set.
    """

    values: Sequence[str | int | None] = ()
    bias_value: ValueFilter = None
    exact: bool = False
    bias: Property = GENDER

    def condition(self) -> Column:
        conditions = [
            F.get("aggregations", position) == str(value)
            for position, value in enumerate(self.values)
            if not _is_wildcard(value)
        ]
        if self.exact:
            conditions.append(F.col("aggregations_len") == len(self.values))
        return reduce(and_, conditions, _bias_matches(self.bias, self.bias_value))

    def slices(self, groupings: Sequence[Grouping]) -> list[CubeSlice]:
        """Return the slices of the given groupings that cover every possible match for this request."""
        filters = {
            position: str(value)
            for position, value in enumerate(self.values)
            if not _is_wildcard(value)
        }

        def is_compatible(grouping: Grouping, position: int) -> bool:
            is_number = filters[position].removeprefix("-").isdigit()
            return position < len(grouping) and (
                is_number or grouping[position].data_type == "string"
            )

        return [
            CubeSlice(
                grouping,
                {self.bias: self.bias_value}
                | {grouping[i]: value for i, value in filters.items()},
            )
            for grouping in groupings
            if all(is_compatible(grouping, position) for position in filters)
        ]


@dataclass(frozen=True)
class PropertyLookup:
    """Match cells whose n-th dimension is the n-th property of ``values`` and satisfies its filter.

    Unless ``exact`` is set, a wildcard matches any property at its position, and cells with additional
    dimensions also match.
    """

    values: Mapping[Property, ValueFilter]
    bias_value: ValueFilter = None
    exact: bool = False
    bias: Property = GENDER

    def condition(self) -> Column:
        conditions = []
        for order, (prop, value_filter) in enumerate(self.values.items(), start=1):
            if not _is_wildcard(value_filter):
                conditions += [
                    value_matches(prop, value_filter),
                    F.expr(f"get({PROPERTY_ORDER}, {order}) = {prop.id}"),
                ]
                if prop == PROJECT:
                    conditions.append(F.col("is_known_project"))
        if self.exact:
            conditions.append(F.col("properties") == grouping_name(self.values))
        return reduce(and_, conditions, _bias_matches(self.bias, self.bias_value))

    def slices(self, groupings: Sequence[Grouping]) -> list[CubeSlice]:
        """Return the slices of the given groupings that cover every possible match for this request."""
        required = {
            i: prop
            for i, (prop, value) in enumerate(self.values.items())
            if not _is_wildcard(value)
        }
        values = {self.bias: self.bias_value} | {
            prop: self.values[prop] for prop in required.values()
        }
        return [
            CubeSlice(grouping, values)
            for grouping in groupings
            if required.items() <= set(enumerate(grouping))
        ]


def value_matches(prop: Property, value_filter: ValueFilter) -> Column:
    """Build a predicate on a property's value. Literals are cast to its type, so '1950' matches 1950."""
    if _is_wildcard(value_filter):
        return F.lit(True)
    column = F.col(prop.column)
    return (
        value_filter(column)
        if callable(value_filter)
        else column == F.lit(value_filter).try_cast(prop.data_type)
    )


def count_slices(
    tables: Tables, spec: CubeSpec, slices: Sequence[CubeSlice]
) -> DataFrame:
    """Compute the cube rows that fall in any of the slices, pushing the filters down to the table scans.

    Slices that filter on project are aggregated separately, so that they read few rows of the largest
    table and that table is fully shuffled at most once.
    """

    def matches_any(selected: Sequence[CubeSlice]) -> Column:
        conditions = (
            (F.col("properties") == grouping_name(s.grouping)) & s.condition(s.values)
            for s in selected
        )
        return reduce(or_, conditions, F.lit(False))

    def aggregate(selected: Sequence[CubeSlice]) -> DataFrame:
        groupings = sorted({s.grouping for s in selected})
        return cube(
            tables.changed(_build_scan_filters(selected, spec.bias)), spec, groupings
        ).filter(matches_any(selected))

    tables = tables.at(tables.fill_ids())
    project_slices = [s for s in slices if PROJECT in s.values]
    other_slices = [s for s in slices if PROJECT not in s.values]
    results = [aggregate(project_slices)] if project_slices else []
    if other_slices:
        results.append(
            aggregate(other_slices).filter(
                ~matches_any(project_slices).eqNullSafe(True)
            )
        )
    return union_by_name(results) if results else cube(tables, spec).limit(0)


def find_by_position(
    cells: DataFrame, requests: Mapping[str, PositionalLookup]
) -> DataFrame:
    """Return the dictionary cells that match each request, tagged with ``request_name``."""
    return _match_requests(cells, requests)


def find_by_property(
    cells: DataFrame, projects: DataFrame, requests: Mapping[str, PropertyLookup]
) -> DataFrame:
    """Return all long-form rows of the cells that match each request, tagged with ``request_name``.

    The long form references projects by id, so a project code without an id matches nothing.
    """
    matches = _match_requests(
        with_project(cells, projects, "true AS is_known_project"), requests
    )
    return cells_to_long(matches.drop("is_known_project"), projects)


def read_stored_metrics(
    tables: Tables, dimensions: Sequence[Property], bias: Property = GENDER
) -> DataFrame:
    """Read the completed metrics for exactly this property set, without scanning the raw tables.

    Raises :class:`UnknownPropertySetError` if the set has never been registered.
    """
    name = grouping_name(dimensions)
    property_set = (
        tables.read("property_set")
        .filter(f"bias_property = {bias.id} AND properties = '{name}'")
        .first()
    )
    if property_set is None:
        raise UnknownPropertySetError(
            f"no metrics of {bias.name} by properties [{name}] are stored"
        )
    set_filter = F.col("properties_id") == property_set.properties_id
    completed = (
        tables.read("metric_coverage")
        .filter(set_filter)
        .select("fill_id", "population_id")
    )
    return (
        tables.read("metric")
        .filter(set_filter)
        .join(completed, ["fill_id", "population_id"], "left_semi")
    )


def with_display_columns(
    metrics: DataFrame,
    fills: DataFrame,
    bias: Property = GENDER,
    populations: Sequence[Population] = POPULATIONS,
) -> DataFrame:
    """Add the display columns ``snapshot_date``, ``population_name`` and ``bias_value``."""
    names = {population.id: population.name for population in populations}
    return metrics.join(
        describe_fills(fills).select("fill_id", "snapshot_date"), "fill_id"
    ).withColumns(
        {
            "population_name": translate("population_id", names),
            "bias_value": F.col(bias.column),
        }
    )


def _build_scan_filters(
    slices: Sequence[CubeSlice], bias: Property
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Build a filter for each table that keeps the rows needed by at least one slice."""
    by_table: dict[str, list[Column]] = {}
    for cube_slice in slices:
        properties = [bias, *cube_slice.grouping]
        by_table.setdefault("human", []).append(
            cube_slice.condition(prop for prop in properties if not prop.bridge)
        )
        for prop in (prop for prop in properties if prop.bridge):
            by_table.setdefault(prop.bridge, []).append(cube_slice.condition([prop]))
    return {
        name: methodcaller("where", reduce(or_, conditions))
        for name, conditions in by_table.items()
    }


def _match_requests(
    cells: DataFrame, requests: Mapping[str, PositionalLookup | PropertyLookup]
) -> DataFrame:
    names = F.array(
        *(F.when(request.condition(), name) for name, request in requests.items())
    )
    return cells.withColumn("request_name", F.explode(names)).filter(
        "request_name IS NOT NULL"
    )


def _bias_matches(bias: Property, value_filter: ValueFilter) -> Column:
    return (F.col("bias_property") == bias.id) & value_matches(bias, value_filter)


def _is_wildcard(value_filter: ValueFilter) -> bool:
    return value_filter is None or value_filter == WILDCARD
