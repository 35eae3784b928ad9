"""Strict parsers for the numbers, ids and dates in input text.

Each returns null for malformed input, whereas a plain cast would accept whitespace, signs and
decimals or raise an error. The patterns end in ``\\z`` because ``$`` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optional minus sign followed by ASCII digits, returning null if the value overflows ``data_type``."""
    return _parse_number(
        text, r"\A-?[0-9]+\z", F.col(text) if isinstance(text, str) else text, data_type
    )


def entity_number(text: Column | str) -> Column:
    """Extract the numeric id from an entity value such as ``Q42``."""
    return _parse_number(text, r"\AQ[0-9]{1,18}\z", F.substring(text, 2, 18), "bigint")


def parse_entity_number(text: Column | str) -> Column:
    """Extract the numeric id from an entity URI such as ``https://example.org/entity/Q42``."""
    return _parse_number(
        text, r"/entity/Q[0-9]+\z", F.substring_index(text, "Q", -1), "bigint"
    )


def signed_year(text: Column | str) -> Column:
    """The year of a date value such as ``+1952-00-00T00:00:00Z`` or ``-0310-04-22T00:00:00Z``."""
    pattern = r"\A([+-][0-9]{1,9})-"
    return _parse_number(text, pattern, F.regexp_extract(text, pattern, 1), "int")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    digits = F.regexp_extract(text, r"\A(?!0000)[0-9]{8}\z", 0)
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_number(
    text: Column | str, pattern: str, digits: Column, data_type: str
) -> Column:
    # A failed cast throws a costly JVM exception, so check the format first; the cast then fails only on overflow.
    return F.when(F.rlike(text, F.lit(pattern)), digits.try_cast(data_type))
