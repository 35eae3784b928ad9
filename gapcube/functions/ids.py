"""Deterministic ids derived from content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content ids are below this bound; fallback ids, assigned after a hash collision, are at or above it.
ID_LIMIT = 1 << 60


def content_id(key: Column | str) -> Column:
    """Return the first 60 bits of the key's MD5 hash as a non-negative bigint.

    Any task or SQL database can compute the same id without a shared counter or a lookup. Collisions
    are possible (about a 0.4% chance of at least one among 10^8 keys); the later key then gets a :func:`fallback_id`.
    """
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def fallback_id(key: Column, attempt: int) -> Column:
    """Return an alternative id after a hash collision. It never equals a content id and differs for each attempt."""
    return content_id(F.concat(F.lit(f"{attempt}#"), key)) + (ID_LIMIT + attempt)
