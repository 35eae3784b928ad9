"""Encoding and decoding of label fields, which use optional double quotes and backslash escapes.

Spark's CSV reader cannot handle both backslash escapes and doubled quotes, so labels are extracted
from raw lines here. All regex quantifiers are possessive, which keeps matching linear and avoids
stack overflows on long labels.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = r"\N"

# Escape sequences for control characters. Any other escaped character decodes to itself.
CONTROL_ESCAPES = {
    r"\0": "\0",
    r"\b": "\b",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\Z": "\x1a",
}

_QUOTED_FIELD = r'"((?:[^"\\]++|\\.|"")*+)"'
_UNQUOTED_FIELD = r'(?!")((?:[^,\\]++|\\.)*+)(?:,|\z)'
_TOKEN = r'(?s)\\.|""|"|[^\\"]++'


def is_complete_label(field: Column) -> Column:
    """Return false if the label has an unterminated quote or ends in an unescaped backslash."""
    return field.isNull() | field.rlike(rf"(?s)\A(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})")


def decode_label(field: Column) -> Column:
    """Unquote and unescape the complete label at the start of ``field``, ignoring any trailing content."""
    is_quoted = field.startswith('"')
    body = F.when(
        is_quoted, F.regexp_extract(field, rf"(?s)\A{_QUOTED_FIELD}", 1)
    ).otherwise(F.regexp_extract(field, rf"(?s)\A{_UNQUOTED_FIELD}", 1))
    escape_map = F.create_map(*map(F.lit, chain.from_iterable(CONTROL_ESCAPES.items())))

    def decode_token(token: Column) -> Column:
        unescaped = F.coalesce(
            F.try_element_at(escape_map, token), F.substring(token, 2, 1)
        )
        return (
            F.when(token.startswith("\\"), unescaped)
            .when(is_quoted & (token == '""'), '"')
            .otherwise(token)
        )

    decoded = F.array_join(
        F.transform(F.regexp_extract_all(body, F.lit(_TOKEN), 0), decode_token), ""
    )
    has_no_escapes = ~(field.contains("\\") | field.contains('""'))
    return F.when(has_no_escapes, body).when(body != NULL_MARKER, decoded)


def encode_label(text: Column) -> Column:
    """Escape and quote text as a single-line field that round-trips through :func:`decode_label`."""
    escaped = F.regexp_replace(text, r'[\\"]', r"\\$0")
    for escape, character in CONTROL_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.concat(F.lit('"'), escaped, F.lit('"'))
