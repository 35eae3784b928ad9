"""Count item co-occurrences within sets without exploding each set into pairs.

The counts are the entries of the Gram matrix of the binary set-by-item matrix, which is a sum over
rows. Each task multiplies one Arrow batch at a time and Spark sums the partial matrices, so a set
of 300 items costs one row in a matrix product rather than 45,000 shuffled pairs.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum dimensions of a dense block in a task, regardless of the batch size or the number of distinct items.
ROWS_PER_BLOCK = 16_384
ITEMS_PER_BLOCK = 512


def count_cooccurrences(
    df: DataFrame,
    items: str,
    group: str = "0",
    weight: str = "1",
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the weighted count ``together`` of each co-occurring pair ``item_a`` <= ``item_b``, per ``group``.

    ``items``, ``group`` and ``weight`` are SQL expressions on ``df``: an array of distinct strings, a non-null
    integer and a positive number. An item paired with itself gives the total weight of the sets containing it.
    The sums are doubles and are exact for integer weights.
    """

    # The helpers are nested so they are serialized with the task and executors need not import this package.
    def compute_gram_entries(batch: pa.RecordBatch) -> Iterator[list]:
        flat_items = batch["items"].flatten()
        vocabulary = flat_items.unique().sort()
        block_ids, offsets = np.divmod(
            pc.index_in(flat_items, vocabulary).to_numpy(), items_per_block
        )
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
        )

        def build_dense_block(block_id: int, values: np.ndarray) -> np.ndarray:
            in_block = block_ids == block_id
            matrix = np.zeros((batch.num_rows, offsets[in_block].max() + 1))
            matrix[row_indices[in_block], offsets[in_block]] = values[
                row_indices[in_block]
            ]
            return matrix

        for left, right in combinations_with_replacement(range(block_ids.max() + 1), 2):
            gram = build_dense_block(
                left, batch["weight"].to_numpy()
            ).T @ build_dense_block(right, np.ones(batch.num_rows))
            a, b = np.nonzero(np.triu(gram) if left == right else gram)
            yield [
                vocabulary.take(a + left * items_per_block),
                vocabulary.take(b + right * items_per_block),
                gram[a, b],
            ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["group"].unique():
                group_rows = batch.filter(pc.equal(batch["group"], group_id))
                for start in range(0, group_rows.num_rows, ROWS_PER_BLOCK):
                    for entries in compute_gram_entries(
                        group_rows.slice(start, ROWS_PER_BLOCK)
                    ):
                        columns = [pa.repeat(group_id, len(entries[0])), *entries]
                        yield pa.record_batch(
                            columns, names=["group", "item_a", "item_b", "together"]
                        )

    return (
        df.selectExpr(
            f"{items} AS items",
            f"bigint({group}) AS group",
            f"double({weight}) AS weight",
        )
        .filter("size(items) > 0")
        .mapInArrow(
            compute_partial_sums,
            "group bigint, item_a string, item_b string, together double",
        )
        .groupBy("group", "item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
