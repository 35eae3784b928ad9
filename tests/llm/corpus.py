"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from gapcube.session import create_small_df

# Column names that operators use internally and that could collide with input columns.
COLLIDING_COLUMNS = (
    "fingerprint salt salts slot size draw row name score features probability label fold words carried "
    "term terms shard block weight rank node parent depth digest header window_no"
).split()

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

SYLLABLES = "ba ke li mo nu pra ste vor wen zi tha gul é ß".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Null, empty, blank and very long texts, a repeated row, a repeated id, and a row without an id."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "\U0001f600  K İ",
        random_text(random.Random(0), 30_000),
        "x" * 50_000,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 3, "the same id with another text"),
        (None, "a row without an id"),
    ]


def documents(
    spark, rows, schema: str = "doc_id long, text string", partitions: int = 3
):
    """Create a DataFrame from the rows, with an extra column for each name in ``COLLIDING_COLUMNS``."""
    return (
        create_small_df(spark, rows, schema)
        .repartition(partitions)
        .selectExpr("*", *(f"7 AS {n}" for n in COLLIDING_COLUMNS))
    )


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Tuples in the order of :func:`tests.support.rows_of`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
