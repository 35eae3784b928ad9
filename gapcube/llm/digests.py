"""Streaming SHA-256 digests of texts that span too many rows to concatenate in memory."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gapcube.llm.batches import rows_to_batches, batches_to_rows


def digest_adjacent_rows(
    df: DataFrame,
    key_col: str,
    hash_cols: Sequence[str],
    sum_cols: Sequence[str],
    separator: str = "",
) -> DataFrame:
    """Aggregate each group of consecutive rows with the same key into one row, in constant memory and with no shuffle.

    Each of ``hash_cols`` becomes the hex digest of its values joined by ``separator``, and each of ``sum_cols`` becomes
    their sum; neither may contain nulls. Other columns keep the group's first value.
    """
    columns = df.columns
    schema = to_arrow_schema(df.schema)
    separator_bytes = separator.encode()
    hash_indices, sum_indices = (
        list(map(columns.index, cols)) for cols in (hash_cols, sum_cols)
    )

    def aggregate_group(group: Iterator[tuple]) -> tuple:
        result = list(next(group))
        digests = {i: hashlib.sha256(result[i].encode()) for i in hash_indices}
        for row in group:
            for i, digest in digests.items():
                digest.update(separator_bytes + row[i].encode())
            for i in sum_indices:
                result[i] += row[i]
        return tuple(
            digests[i].hexdigest() if i in digests else value
            for i, value in enumerate(result)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                aggregate_group(group)
                for _, group in groupby(
                    batches_to_rows(batches), itemgetter(columns.index(key_col))
                )
            ),
            schema,
        )

    return df.mapInArrow(aggregate_partition, df.schema)
