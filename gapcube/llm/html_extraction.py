"""Extract the main text of web pages by classifying each block with a bidirectional LSTM over the whole page.

Extraction is a narrow transformation: pages are labelled within their input partitions, with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.llm.batches import (
    iter_block_slices,
    batches_to_rows,
    split_batches_by_bytes,
)
from gapcube.llm.columns import sanitize_text
from gapcube.llm.html_blocks import Block, lines_of, split_blocks
from gapcube.llm.html_features import NUM_FEATURES, featurize_pages
from gapcube.llm.html_layouts import SyntheticPage
from gapcube.llm.lstm import BiLstm
from gapcube.llm.sampling import seeded_sample
from gapcube.scratch import materialize, materialize_counting, release

# Feature vectors can be many times larger than the source HTML, so batches are kept small.
BLOCK_BYTES = 1 << 20


def generate_layout_examples(
    pages: DataFrame, count: int = 3000, max_source_pages: int = 250, seed: int = 42
) -> DataFrame:
    """Generate at least ``count`` training rows of ``html`` and its main ``text``, using random layouts.

    Each example takes words from anywhere in one page of a seeded sample of at most ``max_source_pages`` pages.
    """
    spark = pages.sparkSession
    sample_df = seeded_sample(
        pages.select("page_id", "html"), ["page_id", "html"], max_source_pages, seed
    )
    # Add an empty page, whose layouts use random words, so a labeller can be trained even on an empty table.
    htmls = (
        sample_df.select(sanitize_text("html").alias("html"))
        .union(spark.sql("SELECT ''"))
        .distinct()
    )
    sources_df, num_sources = materialize_counting(htmls)
    release(sample_df)

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html, page_seed in batches_to_rows(batches):
            words = [
                word for block in split_blocks(html)[0] for word in block.text.split()
            ]
            generated = [
                SyntheticPage(words, page_seed + index)
                for index in range(math.ceil(count / num_sources))
            ]
            yield pa.record_batch(
                {
                    "html": [page.html for page in generated],
                    "text": ["\n".join(p.main) for p in generated],
                }
            )

    seeded_df = sources_df.select("html", F.xxhash64("html", F.lit(seed))).repartition(
        spark.sparkContext.defaultParallelism
    )
    examples = materialize(
        seeded_df.mapInArrow(generate_pages, "html string, text string")
    )
    release(sources_df)
    return examples


def fit_labeller(
    examples: DataFrame,
    max_pages: int = 3000,
    epochs: int = 5,
    learning_rate: float = 0.015,
    seed: int = 42,
) -> BiLstm:
    """Train on a seeded sample of at most ``max_pages`` rows of ``html`` and its main ``text`` (one block per line).

    The examples may come from :func:`generate_layout_examples`, manual labelling, or both.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", BLOCK_BYTES):
            page_blocks, features = featurize_pages(batch["html"].to_pylist())
            labels = [
                _label_main_blocks(blocks, text.as_py().split("\n")).tobytes()
                for blocks, text in zip(page_blocks, batch["text"])
            ]
            packed_features = [
                matrix.astype(np.float16).tobytes() for matrix in features
            ]
            yield pa.record_batch(
                {"draw": batch["draw"], "vectors": packed_features, "marks": labels}
            )

    labeller = BiLstm(NUM_FEATURES, seed=seed)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        sequences = [
            np.frombuffer(features, np.float16).reshape(-1, NUM_FEATURES)
            for _, features, _ in rows
        ]
        weights = labeller.fit(
            sequences,
            [np.frombuffer(labels, bool) for *_, labels in rows],
            epochs,
            learning_rate,
        ).weights
        yield pa.record_batch(
            {
                "name": list(weights),
                "values": [values.ravel() for values in weights.values()],
            }
        )

    sanitized_df = examples.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    sample_df = seeded_sample(sanitized_df, ["html"], max_pages, seed).withColumn(
        "draw", F.xxhash64("html")
    )
    repartitioned_df = sample_df.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    # Training steps are small and sequential, so the bounded sample is moved to a single partition.
    training_df = repartitioned_df.mapInArrow(
        featurize_batches, "draw long, vectors binary, marks binary"
    ).repartition(1)
    for name, values in training_df.mapInArrow(
        train, "name string, values array<float>"
    ).collect():
        labeller.weights[name].flat = values
    release(sample_df)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``, one block per line.

    Null pages, empty pages and pages without an article yield an empty string. Unclosed and unmatched tags are
    tolerated. Duplicate rows and rows without an id or URL are preserved, and an empty input yields no rows.
    Very long pages are labelled without truncation, using about 5 KB of memory per block.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        text_batches = (
            main_texts(htmls[row_slice].to_pylist(), labeller)
            for row_slice in iter_block_slices(htmls, BLOCK_BYTES)
        )
        return pa.array([text for batch in text_batches for text in batch], pa.string())

    return pages.select(
        "page_id", "url", main_text_udf(sanitize_text("html")).alias("text")
    )


def main_texts(htmls: Sequence[str], labeller: BiLstm) -> list[str]:
    page_blocks, features = featurize_pages(htmls)
    main_blocks = (
        compress(blocks, probabilities >= 0.5)
        for blocks, probabilities in zip(page_blocks, labeller.predict(features))
    )
    return ["\n".join(lines_of(blocks)) for blocks in main_blocks]


def _label_main_blocks(
    blocks: Sequence[Block], main_lines: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask of the blocks that match lines of the main text.

    Aligning contiguous runs avoids mistaking a menu entry for a short line with the same text.
    """
    labels = np.zeros(len(blocks), bool)
    texts = [block.text for block in blocks]
    for start, _, size in SequenceMatcher(
        None, texts, main_lines, autojunk=False
    ).get_matching_blocks():
        labels[start : start + size] = True
    return labels
