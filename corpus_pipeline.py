"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs``, regardless of column
names. Each stage processes texts in full, without truncation, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapcube.llm.decontamination import drop_contaminated
from gapcube.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    plan_standard_mix,
    round_trip_token_files,
    train_toxicity_model,
)
from gapcube.llm.simhash import drop_near_duplicates
from gapcube.scratch import materialize_from, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labeled in the ``labels`` table and drop all documents it scores as toxic.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If there are no labels,
    nothing is dropped.
    """
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash cluster.

    Null and empty texts form one cluster. Exact duplicates collapse to one row, and null ids sort last in a cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Items shorter than five characters,
    such as "yes", are skipped; a warning reports their count, and
    :func:`gapcube.llm.decontamination.find_skipped_items` lists them.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share. Copies keep the original id.

    A null source is treated as its own source, and null text counts as zero words. Rows with the same id and text are
    sampled identically.
    """
    return plan_standard_mix(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return each document's start offset, length and checksum.

    Null or empty text encodes to just the end-of-text token. Duplicate rows are all written, and null ids sort last.
    """
    return round_trip_token_files(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet until the next stage finishes."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_from(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
