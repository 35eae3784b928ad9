"""Column expressions for arrays and small constant maps."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null input."""
    return F.coalesce(
        F.sort_array(F.array_except(values, F.array(F.lit(None)))), F.array()
    )


def translate(key: Column | str, mapping: Mapping[object, object]) -> Column:
    """Look up the key in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )
