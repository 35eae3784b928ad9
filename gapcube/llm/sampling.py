"""Size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.scratch import materialize

_HASH_RANGE = 1 << 52


def seeded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Return a materialized sample of at most ``max_rows`` rows, chosen by key hash to be independent of partitioning.

    The table is first filtered to about twice that size, because a plain top-n would take n rows from every task.
    """
    key_hash = F.pmod(F.xxhash64(*key_cols, F.lit(seed)), F.lit(_HASH_RANGE))
    candidates = df.filter(
        key_hash <= min(_HASH_RANGE * 2 * max_rows // max(df.count(), 1), _HASH_RANGE)
    )
    return materialize(candidates.orderBy(key_hash).limit(max_rows))
