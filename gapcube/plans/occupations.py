"""Adding inherited occupations to the stored occupation table."""

from collections.abc import Sequence

from gapcube.operators.hierarchy import with_superclasses
from gapcube.sources.warehouse import Warehouse


def add_superclasses(
    warehouse: Warehouse, fill_ids: Sequence[int] | None = None, levels: int = 1
) -> list[int]:
    """Flag the direct occupations in the given fills (all by default) and add their parent occupations.

    Only fills with a null ``superclass`` are rewritten, so a rerun is a no-op. Returns the rewritten fill ids.
    Counts still cover only direct occupations, unless computed on :meth:`Tables.with_inherited_occupations`.
    """
    tables = warehouse if fill_ids is None else warehouse.at(fill_ids)
    pending_fills = (
        tables.read("human_occupation")
        .filter("superclass IS NULL")
        .select("fill_id")
        .distinct()
    )
    pending_ids = sorted(row.fill_id for row in pending_fills.collect())
    if pending_ids:
        tables = warehouse.at(pending_ids)
        merged = with_superclasses(
            tables.read("human_occupation"), tables.read("occupation_parent"), levels
        )
        warehouse.table("human_occupation").replace_partitions(merged, pending_ids)
    return pending_ids
