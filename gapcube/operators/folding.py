"""Pack fills into bitmasks so that a fact repeated across snapshots is processed once.

Successive snapshots are nearly identical. Fills are therefore grouped into blocks of consecutive ids,
with one bit per fill, and each fact about a person becomes one entry with a bitmask of the fills that
contain it. ANDing those masks gives the fills in which a person has several facts at once, so the
expensive expansion of people into cells runs once per block instead of once per fill.

For example, a person who is in fills 0 to 3 (mask 1111) and has had an article since fill 2 (1100)
produces one row for that project's cell, with mask 1100, which increments the counters of two fills.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.model import Population, Property
from gapcube.sources.tables import Tables

# Each cell has one counter per fill and population. This limit keeps it within whole-stage code generation.
FILLS_PER_BLOCK = 24

_PERSON_BLOCK_KEY = ["qid", "block"]


@dataclass(frozen=True)
class FillPacking:
    """Block layout: ``width`` fill ids per block, with ``slots`` in use. Defaults to one fill per block."""

    width: int = 1
    slots: tuple[int, ...] = (0,)

    @classmethod
    def suited_to(cls, tables: Tables, properties: Sequence[Property]) -> FillPacking:
        """Enable packing only when it is worth the shuffle: multiple fills, and bridge tables to join and expand."""
        fill_ids = tables.fill_ids() if any(prop.bridge for prop in properties) else []
        if len(fill_ids) < 2:
            return cls()
        return cls(
            FILLS_PER_BLOCK,
            tuple(sorted({fill_id % FILLS_PER_BLOCK for fill_id in fill_ids})),
        )

    def with_bit(self, df: DataFrame) -> DataFrame:
        """Add ``block`` (the first fill id of the row's block) and ``bit`` (the bit for the row's fill)."""
        slot_expr = f"pmod(fill_id, {self.width})"
        return df.selectExpr(
            "*",
            f"fill_id - {slot_expr} AS block",
            f"shiftleft(1, int({slot_expr})) AS bit",
        )

    def count(self, mask: str, alias: str) -> Column:
        """Return an aggregate that builds an array of per-slot counts of rows with that slot's bit set in ``mask``."""
        count_exprs = ", ".join(
            f"count_if(({mask}) & {1 << slot} != 0)" for slot in self.slots
        )
        return F.expr(f"array({count_exprs}) AS {alias}")

    def at_least(self, count_column: str, min_count: int) -> str:
        """Return a SQL expression for the bitmask of slots whose count is at least ``min_count``."""
        return " + ".join(
            f"IF({count_column}[{i}] >= {min_count:d}, {1 << slot}, 0)"
            for i, slot in enumerate(self.slots)
        )

    def unfold(self, df: DataFrame, *count_columns: str) -> DataFrame:
        """Explode the per-slot count arrays into one row per fill, replacing ``block`` with ``fill_id``."""
        first_column, *other_columns = count_columns
        passthrough_columns = [
            column for column in df.columns if column not in ("block", *count_columns)
        ]
        return df.selectExpr(
            "*", f"posexplode({first_column}) AS (nth, element)"
        ).selectExpr(
            f"block + array({', '.join(map(str, self.slots))})[nth] AS fill_id",
            *passthrough_columns,
            f"element AS {first_column}",
            *(f"{name}[nth] AS {name}" for name in other_columns),
        )


def mask_column_name(target: Population | Property) -> str:
    """Return the name of the bitmask column marking the fills where a person is in a population or has a property value."""
    return (
        f"in_{target.id}"
        if isinstance(target, Population)
        else f"holds_{target.column}"
    )


def build_packed_profiles(
    tables: Tables,
    packing: FillPacking,
    properties: Sequence[Property],
    populations: Sequence[Population],
    required_properties: Collection[Property] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per person, block and combination of single-valued property values.

    Each row has those values, a bitmask per population, an array of (value, mask) structs per bridge table
    (null if there are none), and ``known``, the bitmask of properties that have a value. People missing any
    of ``required_properties`` are dropped at the scan or the join. ``extra_columns`` lists additional
    ``human`` columns to keep.

    The shuffle for a bridge join also deduplicates the person rows, whether there is one fill or many.
    """
    conditions = [
        f"{prop.column} IS NOT NULL" for prop in required_properties if not prop.bridge
    ]
    conditions.append(
        "(" + " OR ".join(f"({pop.condition})" for pop in populations) + ")"
    )
    people = packing.with_bit(tables.read("human").filter(" AND ".join(conditions)))
    scalar_columns = [
        *(prop.column for prop in properties if not prop.bridge),
        *extra_columns,
    ]
    bridge_properties = [prop for prop in properties if prop.bridge]
    mask_exprs = {
        mask_column_name(pop): f"IF({pop.condition}, bit, 0)" for pop in populations
    }
    mask_aggs = [
        F.expr(f"bit_or({mask}) AS {name}") for name, mask in mask_exprs.items()
    ]
    if packing.width > 1:
        people = people.groupBy(*_PERSON_BLOCK_KEY, *scalar_columns).agg(*mask_aggs)
    elif bridge_properties:
        people = people.groupBy(*_PERSON_BLOCK_KEY).agg(
            *(F.max(column).alias(column) for column in scalar_columns), *mask_aggs
        )
    else:
        people = people.selectExpr(
            *_PERSON_BLOCK_KEY,
            *scalar_columns,
            *(f"{mask} AS {name}" for name, mask in mask_exprs.items()),
        )
    for prop in bridge_properties:
        # Never broadcast a bridge table: it grows with the number of people and is far larger in memory than on disk.
        bridge_entries = _aggregate_bridge_entries(tables, packing, prop).hint("merge")
        people = people.join(
            bridge_entries,
            _PERSON_BLOCK_KEY,
            "inner" if prop in required_properties else "left",
        )
    known_mask_expr = " + ".join(
        f"IF({prop.list_column or prop.column} IS NULL, 0, {prop.bit})"
        for prop in properties
    )
    return people.selectExpr("*", f"{known_mask_expr} AS known")


def _aggregate_bridge_entries(
    tables: Tables, packing: FillPacking, prop: Property
) -> DataFrame:
    bridge_df = packing.with_bit(tables.held(prop).withColumnRenamed("human_id", "qid"))
    value_column = prop.column
    mask_column = mask_column_name(prop)
    list_column = prop.list_column
    if packing.width > 1:
        value_masks = bridge_df.groupBy(*_PERSON_BLOCK_KEY, value_column).agg(
            F.bit_or("bit").alias(mask_column)
        )
        return value_masks.groupBy(*_PERSON_BLOCK_KEY).agg(
            F.collect_list(F.struct(value_column, mask_column)).alias(list_column)
        )
    # With one fill per block every value has the same mask, so the first of the two shuffles can be skipped.
    entry_type = f"struct<{value_column}: {prop.data_type}, {mask_column}: int>"
    return (
        bridge_df.groupBy(*_PERSON_BLOCK_KEY)
        .agg(F.collect_set(value_column).alias("held"))
        .selectExpr(
            *_PERSON_BLOCK_KEY,
            f"CAST(arrays_zip(held, array_repeat(1, size(held))) AS array<{entry_type}>) AS {list_column}",
        )
    )
