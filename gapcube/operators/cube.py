"""Count people over multiple grouping sets of single- and multi-valued dimensions at once.

A person with two citizenships counts once in each country, so a coarse cell is not the sum of finer
ones and ``DataFrame.cube`` over joined tables would overcount. Instead, each profile is exploded into
one row per cell it belongs to. A plain count then equals a distinct count of people, all groupings
share one aggregation, and hot cells are pre-aggregated map-side.

Most cells have three or more dimensions, and few of those reach their threshold. A cell's count never exceeds that of
a coarser cell, so they are counted in a second pass, restricted to values with frequent pairs (Apriori pruning).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.model import (
    EVERYONE,
    GENDER,
    PROPERTIES,
    STANDARD_CUBE,
    CubeSpec,
    Grouping,
    Population,
    Property,
    grouping_dimensions,
    properties_to_mask,
    enumerate_groupings,
)
from gapcube.operators.folding import (
    FillPacking,
    build_packed_profiles,
    mask_column_name,
)
from gapcube.operators.keyed import union_by_name
from gapcube.scratch import materialize
from gapcube.sources.tables import Tables


def explode_groupings(df: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Explode each row into one row per grouping covered by its ``known`` mask, adding the bitmask ``grouped``."""
    masks = ", ".join(
        str(mask)
        for mask in sorted({properties_to_mask(grouping) for grouping in groupings})
    )
    return df.selectExpr("*", f"explode(array({masks})) AS grouped").filter(
        "grouped & known = grouped"
    )


def properties_column() -> Column:
    """Decode the ``grouped`` bitmask into ``properties``, a comma-separated list of ascending property ids."""
    id_exprs = ", ".join(
        f"IF(grouped & {prop.bit} != 0, '{prop.id}', NULL)" for prop in PROPERTIES
    )
    return F.expr(f"concat_ws(',', {id_exprs}) AS properties")


def memberships(
    people: DataFrame,
    groupings: Sequence[Grouping],
    bias: Property,
    populations: Sequence[Population],
    frequent_values: DataFrame | None = None,
) -> DataFrame:
    """Return one row per packed profile and cell it belongs to, with a bitmask of fills per population.

    Columns: ``qid``, ``block``, ``grouped``, the bias, the dimensions (null outside the grouping) and the masks.
    If ``frequent_values`` is given, other values are pruned before the next dimension is exploded, to limit fan-out.
    """
    if bias.bridge:
        df = people.selectExpr("*", f"inline({bias.list_column})")
    else:
        df = people.filter(f"{bias.column} IS NOT NULL")
    df = explode_groupings(df, groupings)
    dimensions = grouping_dimensions(groupings)
    for prop in dimensions:
        value_expr = (
            f"IF(grouped & {prop.bit} != 0, {prop.list_column or prop.column}, NULL)"
        )
        if prop.bridge:
            df = df.selectExpr("*", f"inline_outer({value_expr})")
        else:
            df = df.withColumn(prop.column, F.expr(value_expr))
        if frequent_values is not None:
            join_keys = ["block", "grouped", bias.column, prop.column]
            allowed_values = frequent_values.filter(
                f"{prop.column} IS NOT NULL"
            ).selectExpr(*join_keys, "true AS is_viable")
            df = (
                df.join(allowed_values, join_keys, "left")
                .filter(f"is_viable OR {prop.column} IS NULL")
                .drop("is_viable")
            )
    bridge_masks_sql = "".join(
        f" & coalesce({mask_column_name(prop)}, -1)"
        for prop in (bias, *dimensions)
        if prop.bridge
    )
    mask_cols = [mask_column_name(population) for population in populations]
    cell_cols = [prop.column for prop in (bias, *dimensions)]
    df = df.selectExpr(
        "qid",
        "block",
        "grouped",
        *cell_cols,
        *(f"{mask}{bridge_masks_sql} AS {mask}" for mask in mask_cols),
    )
    return df.filter(f"{' | '.join(mask_cols)} != 0")


def cube(
    tables: Tables,
    spec: CubeSpec = STANDARD_CUBE,
    groupings: Sequence[Grouping] | None = None,
) -> DataFrame:
    """Return the cube cells that meet their threshold, for every fill in the tables.

    Columns: ``fill_id``, ``population_id``, ``properties``, the bias, the dimensions and ``total``.
    ``groupings`` restricts the computation to a subset of the cube; only the bridge tables it needs are read.
    """
    groupings = spec.groupings if groupings is None else groupings
    used_props = [spec.bias, *grouping_dimensions(groupings)]
    required_props = [
        prop
        for prop in used_props
        if prop == spec.bias or all(prop in grouping for grouping in groupings)
    ]
    packing = FillPacking.suited_to(tables, used_props)
    people = build_packed_profiles(
        tables, packing, used_props, spec.populations, required_props
    )
    return cube_from_profiles(
        materialize(people) if _prunable_groupings(spec, groupings) else people,
        packing,
        spec,
        groupings,
    )


def cube_from_profiles(
    people: DataFrame,
    packing: FillPacking,
    spec: CubeSpec,
    groupings: Sequence[Grouping],
) -> DataFrame:
    """Compute the result of :func:`cube` from packed profiles, which are scanned twice if any grouping is prunable."""
    thresholds = {
        properties_to_mask(grouping): spec.threshold(grouping) for grouping in groupings
    }
    fine_groupings = _prunable_groupings(spec, groupings)
    pairs = [
        pair
        for grouping in fine_groupings
        for pair in enumerate_groupings(grouping, 2)
        if len(pair) == 2
    ]
    coarse_groupings = [
        *(grouping for grouping in groupings if grouping not in fine_groupings),
        *pairs,
    ]
    counts = _count_packed_profiles(people, packing, spec, coarse_groupings)
    if fine_groupings:
        meets_min_threshold = F.col("peak") >= F.least(
            _lookup_by_grouping(thresholds),
            F.lit(min(map(spec.threshold, fine_groupings))),
        )
        counts = materialize(counts.filter(meets_min_threshold))
        frequent_values = materialize(
            _find_frequent_values(counts, spec, fine_groupings)
        )
        counts = union_by_name(
            [
                counts,
                _count_packed_profiles(
                    people, packing, spec, fine_groupings, frequent_values
                ),
            ]
        )
    cell_cols = [prop.column for prop in (spec.bias, *grouping_dimensions(groupings))]
    stack_args = ", ".join(f"{pop.id}, totals_{pop.id}" for pop in spec.populations)
    frequent_cells = counts.withColumn(
        "threshold", _lookup_by_grouping(thresholds)
    ).filter("peak >= threshold")
    unpivot_expr = (
        f"stack({len(spec.populations)}, {stack_args}) AS (population_id, total)"
    )
    totals = frequent_cells.selectExpr(
        "block", "grouped", *cell_cols, "threshold", unpivot_expr
    )
    unsuppressed_cells = packing.unfold(totals, "total").filter("total >= threshold")
    return unsuppressed_cells.select(
        "fill_id", "population_id", properties_column(), *cell_cols, "total"
    )


def count_people(
    tables: Tables,
    *dimensions: Property,
    population: Population = EVERYONE,
    bias: Property = GENDER,
) -> DataFrame:
    """Count one population by one grouping, without suppression: ``fill_id``, the bias, the dimensions, ``total``."""
    spec = CubeSpec(dimensions, (population,), len(dimensions), {}, bias)
    return cube(tables, spec, [dimensions]).drop("population_id", "properties")


def _prunable_groupings(
    spec: CubeSpec, groupings: Sequence[Grouping]
) -> list[Grouping]:
    return [
        grouping
        for grouping in groupings
        if len(grouping) > 2 and spec.threshold(grouping) > 1
    ]


def _lookup_by_grouping(values_by_mask: Mapping[int, int]) -> Column:
    """Look up the value for each row's ``grouped`` mask, returning null if there is none."""
    return F.expr(
        f"CASE grouped {' '.join(f'WHEN {mask} THEN {value:d}' for mask, value in values_by_mask.items())} END"
    )


def _count_packed_profiles(
    people: DataFrame,
    packing: FillPacking,
    spec: CubeSpec,
    groupings: Sequence[Grouping],
    frequent_values: DataFrame | None = None,
) -> DataFrame:
    """Return an array of totals per population for each block and cell, with their overall maximum as ``peak``."""
    mask_by_total_col = {
        f"totals_{pop.id}": mask_column_name(pop) for pop in spec.populations
    }
    return (
        memberships(people, groupings, spec.bias, spec.populations, frequent_values)
        .groupBy(
            "block",
            "grouped",
            *(prop.column for prop in (spec.bias, *grouping_dimensions(groupings))),
        )
        .agg(*(packing.count(mask, name) for name, mask in mask_by_total_col.items()))
        .withColumn("peak", F.array_max(F.concat(*mask_by_total_col)))
    )


def _find_frequent_values(
    counts: DataFrame, spec: CubeSpec, fine_groupings: Sequence[Grouping]
) -> DataFrame:
    """For each fine grouping, return the values that are in a pair meeting its threshold with every other dimension."""
    dimensions = grouping_dimensions(fine_groupings)
    stack_args = ", ".join(
        f"{properties_to_mask(grouping)}, {spec.threshold(grouping):d}"
        for grouping in fine_groupings
    )
    value_cols = [
        F.expr(f"IF(bit = {prop.bit}, {prop.column}, NULL) AS {prop.column}")
        for prop in dimensions
    ]
    return (
        counts.filter("bit_count(grouped) = 2")
        .withColumnRenamed("grouped", "pair")
        .selectExpr(
            "*", f"stack({len(fine_groupings)}, {stack_args}) AS (grouped, threshold)"
        )
        .filter("pair & grouped = pair AND peak >= threshold")
        .withColumn("bit", F.explode(F.lit([prop.bit for prop in dimensions])))
        .filter("pair & bit != 0")
        .groupBy("block", "grouped", spec.bias.column, *value_cols)
        .agg(F.bit_or("pair").alias("paired"))
        .filter("paired = grouped")
    )
