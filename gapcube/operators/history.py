"""Track changes to people across a series of fills.

Each fact about a person is first reduced to a presence mask: a bitmask of the fills that contain it.
This takes one aggregation, after which the data is about the size of one snapshot regardless of the
series length. A fact appears or disappears wherever two adjacent bits differ.

A long series is split into blocks. Bit 1 of a block is the fill at position ``first`` of the series,
and bit 0 repeats the preceding fill, so that every transition falls within one block.

Tables are counted first, and large ones are repartitioned by person based on their row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.fills import Fill, ids_of
from gapcube.model import INSTANCE_OF, PROPERTIES, Property
from gapcube.operators.keyed import union_by_name
from gapcube.sizing import repartition_by_size, repartition_if_large
from gapcube.sources.tables import Tables

TRANSITIONS_PER_BLOCK = 62

# Fact value, stored under the "instance of" property, that marks a person as present in a fill.
PRESENCE_FACT = "person"

_PERSON_BLOCK_KEY = ["qid", "first"]

# Reasons for entering or leaving a project's count, in order: the person, the link or the gender changed.
_INFLOW_COLUMNS = ("new_people", "new_links", "gender_in")
_OUTFLOW_COLUMNS = ("lost_people", "lost_links", "gender_out")


def fill_id_array(fills: Sequence[Fill]) -> str:
    """Return a SQL array expression of the fill ids, in order."""
    return f"CAST(array({', '.join(map(str, ids_of(fills)))}) AS array<bigint>)"


def build_fact_events(
    tables: Tables, series: Sequence[Fill], properties: Sequence[Property] = PROPERTIES
) -> DataFrame:
    """Return a row each time a fact ``appears`` or disappears, with ``qid``, ``property_id``, ``fact_value`` and ``fill_id``.

    ``position`` is the fill's index in the series; every fact in the first fill appears at position 0.
    Bridge rows count as facts only in fills that also contain the person.
    """
    scalar_properties = [prop for prop in properties if not prop.bridge]
    stack_args = ", ".join(
        [
            f"{INSTANCE_OF}, '{PRESENCE_FACT}'",
            *(f"{prop.id}, string({prop.column})" for prop in scalar_properties),
        ]
    )
    people, row_count = _build_presence_masks(
        tables, "human", series, *(prop.column for prop in scalar_properties)
    )
    fact_dfs = [
        people.selectExpr(
            *_PERSON_BLOCK_KEY,
            "held",
            f"stack({len(scalar_properties) + 1}, {stack_args}) AS (property_id, fact_value)",
        )
    ]
    total_fact_rows = row_count * (len(scalar_properties) + 1)
    for prop in properties:
        if prop.bridge:
            bridge_masks, row_count = _build_presence_masks(
                tables, prop.bridge, series, prop.column
            )
            fact_exprs = (
                f"{prop.id} AS property_id",
                f"string({prop.column}) AS fact_value",
            )
            fact_dfs.append(
                bridge_masks.selectExpr(*_PERSON_BLOCK_KEY, "held", *fact_exprs)
            )
            total_fact_rows += row_count
    # Each block contains roughly as many facts as one snapshot.
    estimated_rows = (
        total_fact_rows
        * (len(series) // TRANSITIONS_PER_BLOCK + 1)
        // max(len(series), 1)
    )
    person_mask_expr = f"bit_or(IF(property_id = {INSTANCE_OF}, held, 0)) OVER (PARTITION BY qid, first)"
    presence_masks = (
        # Shuffle by person once; all later aggregations and windows reuse this partitioning.
        repartition_by_size(
            union_by_name(fact_dfs).filter("fact_value IS NOT NULL"),
            estimated_rows,
            "qid",
        )
        .groupBy(*_PERSON_BLOCK_KEY, "property_id", "fact_value")
        .agg(F.bit_or("held").alias("held"))
        .withColumn("held", F.expr(f"held & {person_mask_expr}"))
    )
    return _changes(presence_masks, series).select(
        "qid", "property_id", "fact_value", "fill_id", "position", "appears"
    )


def find_changed_people(tables: Tables, series: Sequence[Fill]) -> DataFrame:
    """Return the people 'added', 'removed' or 'changed' in each fill after the first, with the changed properties."""
    return (
        build_fact_events(tables, series)
        .filter("position > 0")
        .groupBy("qid", "fill_id")
        .agg(
            F.expr(f"max(IF(property_id = {INSTANCE_OF}, appears, NULL)) AS arrives"),
            F.expr("sort_array(collect_set(property_id)) AS properties"),
        )
        .selectExpr(
            "fill_id",
            "qid",
            "CASE arrives WHEN true THEN 'added' WHEN false THEN 'removed' ELSE 'changed' END AS change_type",
            "IF(arrives IS NULL, properties, array()) AS changed_properties",
        )
    )


def project_churn(tables: Tables, series: Sequence[Fill]) -> DataFrame:
    """Count the people each project gained and lost, by gender and reason, in each fill after the first."""
    genders = _build_presence_masks(tables, "human", series, "gender")[0].selectExpr(
        *_PERSON_BLOCK_KEY,
        "gender",
        "held AS has_gender",
        "bit_or(held) OVER (PARTITION BY qid, first) AS is_present",
    )
    sitelinks = _build_presence_masks(tables, "human_sitelink", series, "sitelink")[
        0
    ].withColumnRenamed("held", "has_link")
    members = genders.filter("gender IS NOT NULL").join(
        sitelinks.hint("merge"), _PERSON_BLOCK_KEY
    )
    # The reason is the first of person, link and gender that is missing in the fill where the person is not counted.
    absent_bit_expr = "IF(appears, bit - 1, bit)"
    reason_expr = f"CASE 0 WHEN getbit(is_present, {absent_bit_expr}) THEN 0 WHEN getbit(has_link, {absent_bit_expr}) THEN 1 ELSE 2 END"
    return (
        _changes(members.selectExpr("*", "has_gender & has_link AS held"), series)
        .filter("position > 0")
        .withColumn("reason", F.expr(reason_expr))
        .groupBy("fill_id", "sitelink", "gender")
        .agg(
            *(
                F.expr(f"count_if(appears AND reason = {code}) AS {name}")
                for code, name in enumerate(_INFLOW_COLUMNS)
            ),
            *(
                F.expr(f"count_if(NOT appears AND reason = {code}) AS {name}")
                for code, name in enumerate(_OUTFLOW_COLUMNS)
            ),
            F.expr("sum(IF(appears, 1, -1)) AS net_change"),
        )
    )


def build_fact_intervals(
    tables: Tables, series: Sequence[Fill], properties: Sequence[Property] = PROPERTIES
) -> DataFrame:
    """Return one validity interval per person, fact and run of consecutive fills that contain the fact.

    A fact's appearances and disappearances alternate, so each interval ends at the fact's next event.
    """
    date_literals = ", ".join(f"'{fill.dump_date}'" for fill in series)
    dates_expr = f"CAST(array({date_literals}) AS array<date>)"
    return (
        build_fact_events(tables, series, properties)
        .selectExpr(
            "*",
            "lead(position) OVER (PARTITION BY qid, property_id, fact_value ORDER BY position) AS ends",
        )
        .filter("appears")
        .selectExpr(
            "qid",
            "property_id",
            "fact_value",
            "fill_id AS first_fill_id",
            f"get({dates_expr}, position) AS valid_from",
            f"get({dates_expr}, ends) AS valid_to",
            f"coalesce(ends, {len(series)}) - position AS fill_count",
        )
    )


def restore_profiles(
    intervals: DataFrame,
    series: Sequence[Fill],
    target_fills: Sequence[Fill],
    properties: Sequence[Property] = PROPERTIES,
) -> DataFrame:
    """Rebuild the profiles for ``target_fills`` using only the :func:`build_fact_intervals` output for their series."""
    fill_ids_expr = fill_id_array(series)
    interval_fills_expr = f"slice({fill_ids_expr}, int(array_position({fill_ids_expr}, first_fill_id)), fill_count)"

    def build_agg_expr(prop: Property) -> str:
        value_expr = (
            f"CAST(IF(property_id = {prop.id}, fact_value, NULL) AS {prop.data_type})"
        )
        return (
            f"sort_array(collect_list({value_expr}))"
            if prop.bridge
            else f"max({value_expr})"
        )

    property_aggs = {
        prop.list_column or prop.column: F.expr(build_agg_expr(prop))
        for prop in properties
    }
    return (
        # Repartition by person before exploding the facts into one row per fill.
        repartition_by_size(intervals, intervals.count() * len(target_fills), "qid")
        .selectExpr(
            "*",
            f"explode(array_intersect({interval_fills_expr}, {fill_id_array(target_fills)})) AS fill_id",
        )
        .groupBy("qid", "fill_id")
        .agg(*(aggregate.alias(name) for name, aggregate in property_aggs.items()))
        .select("fill_id", "qid", *property_aggs)
    )


def _build_presence_masks(
    tables: Tables, table_name: str, series: Sequence[Fill], *columns: str
) -> tuple[DataFrame, int]:
    """Build ``held``, the bitmask of fills containing each combination of person, block and ``columns`` values.

    Returns the masks and the table's total row count across the series.
    """
    df = tables.at(ids_of(series)).read(table_name).withColumnRenamed("human_id", "qid")
    row_count = df.count()
    presence_masks = (
        repartition_if_large(df.select("qid", "fill_id", *columns), row_count, "qid")
        .selectExpr(
            "qid",
            *columns,
            f"int(array_position({fill_id_array(series)}, fill_id)) - 1 AS at",
        )
        .selectExpr(
            "*",
            f"explode(sequence(at DIV {TRANSITIONS_PER_BLOCK}, (at + 1) DIV {TRANSITIONS_PER_BLOCK})) AS block",
        )
        .selectExpr("*", f"int(block) * {TRANSITIONS_PER_BLOCK} AS first")
        .groupBy(*_PERSON_BLOCK_KEY, *columns)
        .agg(F.expr("bit_or(shiftleft(1L, at - first + 1)) AS held"))
    )
    return presence_masks, row_count


def _changes(presence_masks: DataFrame, series: Sequence[Fill]) -> DataFrame:
    """Explode each presence mask into one row per ``bit`` of ``held`` that differs from the previous bit."""
    return (
        presence_masks.selectExpr(
            "*",
            f"explode(sequence(1, {min(TRANSITIONS_PER_BLOCK, len(series)) or 1})) AS bit",
        )
        .selectExpr(
            "*", "first + bit - 1 AS position", "getbit(held, bit) = 1 AS appears"
        )
        .filter(
            f"getbit(held, bit) != getbit(held, bit - 1) AND position < {len(series)}"
        )
        .selectExpr("*", f"get({fill_id_array(series)}, position) AS fill_id")
    )
