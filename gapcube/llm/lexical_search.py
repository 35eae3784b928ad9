"""Exact BM25 search in integer arithmetic, over an inverted index with impact-ordered posting lists.

The index is partitioned by document into shards of bounded size, so a term found in every document is not a hot key
and the build needs no shuffle. It is independent of the queries, so it can be persisted and reused. A search joins the
query terms to their posting lists, finds each shard's top k with :mod:`gapcube.llm.nra`, and merges the results.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcube.llm.batches import (
    lengths_to_offsets,
    release_memory,
    from_utf8_buffers,
    split_batches_by_bytes,
    to_utf8_buffers,
)
from gapcube.llm.columns import sanitize_text
from gapcube.llm.nra import ImpactLists, find_top_k_documents
from gapcube.scratch import materialize, materialize_counting, release

# A shard is flushed once its terms and their offsets reach this size, which corresponds to about 11 MB of prose.
SHARD_BYTES = 24 << 20

# Target total of query terms and results per query block. A task ranks one shard for one block.
BLOCK_SIZE = 1 << 20

# Sentinel term that occurs in no text. Its row holds the shard's document ids and each document's minimum impact.
DIRECTORY_TERM = ""

_INDEX_SCHEMA = "shard long, term string, df int, documents array<int>, impacts array<int>, doc_ids array<long>"
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths and length normalisation ``b`` in hundredths."""

    k1: int = 20
    b: int = 50

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits.
        return np.array(
            [
                100 - self.b + self.b * length * n_docs // n_terms
                for length in lengths.tolist()
            ],
            np.int64,
        )

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's full weight."""
        return (10**9 * term_freqs // (1000 * term_freqs + self.k1 * norms)).astype(
            np.int32
        )


def build_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build an inverted index of ``text``, with one row per shard and term. Persist it before calling :func:`search`.

    Null and empty texts have no terms and are excluded from all statistics. Every other row is a separate document,
    including duplicates and rows with a null ``doc_id``. Empty input gives an empty index. Texts are never split or
    truncated, so a task needs memory of about 11 times the size of its shard's text, or of a single larger text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))

    def count_docs_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches):
            lengths = _find_term_starts(*to_utf8_buffers(block["text"]))[2]
            yield pa.record_batch(
                {"n_docs": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
            )

    n_docs, n_terms = (
        texts.select("text")
        .mapInArrow(count_docs_and_terms, "n_docs long, n_terms long")
        .groupBy()
        .sum()
        .first()
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            _iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _build_shard_batches(shard_id, shard, scoring, n_docs, n_terms)
            release_memory()

    return texts.mapInArrow(index_partition, _INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int = 50, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    The score is the sum, over the distinct terms of the query's ``text``, of the term's impact in the document times
    its IDF in thousandths. Ties are broken by ascending ``doc_id``, nulls last. Rows with the same ``query_id``,
    including null, form one query. A query with no indexed terms returns no rows. Either input may be empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return extract_terms(texts).cast(pa.list_(pa.string()))

    tokenized = queries.select(
        F.col("query_id").cast("long"), tokenize(sanitize_text()).alias("terms")
    )
    distinct_terms = tokenized.select(
        "query_id", F.explode(F.array_append("terms", DIRECTORY_TERM)).alias("term")
    ).distinct()
    query_terms, n_query_terms, n_queries = materialize_counting(
        distinct_terms, "true", f"term = '{DIRECTORY_TERM}'"
    )
    block_id = F.pmod(
        F.xxhash64("query_id"),
        F.lit(math.ceil((n_query_terms + k * n_queries) / block_size) or 1),
    )
    queries_by_term = query_terms.groupBy("term", block_id.alias("block")).agg(
        F.collect_list(F.struct("query_id")).alias("askers")
    )
    # Materialize so that the planner knows the size when choosing between a broadcast join and a shuffle join.
    weighted_terms = materialize(
        queries_by_term.join(_compute_term_weights(index, query_terms), "term")
    )
    release(query_terms)

    def rank_shard(postings: pa.Table) -> pa.Table:
        return _rank_shard(postings, k)

    grouped_postings = index.join(weighted_terms, "term").groupBy("shard", "block")
    candidates = grouped_postings.applyInArrow(
        rank_shard, "query_id long, doc_id long, score long"
    )
    # Spark limits each task's output to the top k rows per query before this shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return candidates.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def extract_terms(texts: pa.Array) -> pa.LargeListArray:
    """Tokenize each text into terms, keeping duplicates."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    in_term, is_term_start, lengths = _find_term_starts(data, offsets)
    term_offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), from_utf8_buffers(data[in_term], term_offsets)
    )


def _find_term_starts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of term bytes, a mask of term starts, and the number of terms in each text."""
    in_term = _IS_TERM_BYTE.take(data)
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    return (
        in_term,
        is_term_start,
        np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets)),
    )


def _compute_term_weights(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    n_docs = (
        index.filter(F.col("term") == DIRECTORY_TERM).agg(F.sum("df")).first()[0] or 0
    )
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.sum("df") + 1)))
    return (
        index.join(query_terms.select("term").distinct(), "term")
        .groupBy("term")
        .agg(weight.alias("weight"))
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield document ids and terms in shards of bounded size, skipping documents with no terms."""
    buffered: list[pa.RecordBatch] = []
    for block in split_batches_by_bytes(batches, block_bytes=max(shard_bytes // 16, 1)):
        terms = extract_terms(block["text"])
        batch = pa.record_batch({"doc_id": block["doc_id"], "terms": terms}).filter(
            pc.greater(terms.value_lengths(), 0)
        )
        if len(batch):
            buffered.append(batch)
        if sum(batch.nbytes for batch in buffered) >= shard_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard_batches(
    shard_id: int, shard: pa.Table, scoring: Bm25, n_docs: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's directory row and posting lists. Documents are numbered in ``doc_id`` order within the shard."""
    id_order = pc.sort_indices(shard["doc_id"]).to_numpy()
    lengths = pc.list_value_length(shard["terms"]).to_numpy()
    norms = scoring.norms(lengths[id_order], n_docs, n_terms)
    encoded = pc.list_flatten(shard["terms"]).combine_chunks().dictionary_encode()
    occurrences = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.argsort(id_order), lengths
    )
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    term_ids = postings >> 32
    documents = postings.astype(np.int32)
    impacts = scoring.impacts(term_freqs, norms[documents])
    order = np.argsort((term_ids << 32) - impacts, kind="stable")

    def build_batches(
        terms: pa.Array,
        doc_freqs: np.ndarray,
        doc_ids: pa.Array,
        **list_values: np.ndarray,
    ) -> list[pa.RecordBatch]:
        offsets = lengths_to_offsets(doc_freqs).astype(np.int32)
        scalar_columns = {
            "shard": np.full(len(terms), shard_id),
            "term": terms.cast(pa.string()),
            "df": doc_freqs.astype(np.int32),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_values.items()
        }
        return pa.table(
            scalar_columns | list_columns | {"doc_ids": doc_ids}
        ).to_batches(1 << 16)

    ids = pa.ListArray.from_arrays(
        [0, len(shard)], shard["doc_id"].take(id_order).combine_chunks()
    )
    directory_postings = {
        "documents": np.arange(len(shard), dtype=np.int32),
        "impacts": scoring.impacts(1, norms),
    }
    yield from build_batches(
        pa.array([DIRECTORY_TERM]), np.array([len(shard)]), ids, **directory_postings
    )
    null_ids = pa.nulls(len(encoded.dictionary), ids.type)
    yield from build_batches(
        encoded.dictionary,
        np.bincount(term_ids),
        null_ids,
        documents=documents[order],
        impacts=impacts[order],
    )


def _rank_shard(postings: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` documents for each query that references any of these posting lists."""
    directory_row = pc.index(postings["term"], DIRECTORY_TERM).as_py()
    shard = ImpactLists(
        lengths_to_offsets(postings["df"].to_numpy()),
        pc.list_flatten(postings["documents"]).to_numpy(),
        pc.list_flatten(postings["impacts"]).to_numpy(),
        postings["impacts"][directory_row].values.to_numpy(),
    )
    queries_by_term = postings["askers"].combine_chunks()
    weights = postings["weight"].to_numpy()
    query_terms = pa.table(
        {
            "query_id": queries_by_term.flatten().field("query_id"),
            "row": pc.list_parent_indices(queries_by_term),
        }
    )
    queries = query_terms.group_by("query_id", use_threads=False).aggregate(
        [("row", "list")]
    )
    rows_per_query = (
        np.setdiff1d(row_list.values.to_numpy(), directory_row)
        for row_list in queries["row_list"]
    )
    documents, scores, _ = zip(
        *(
            find_top_k_documents(shard, rows, weights[rows], k)
            for rows in rows_per_query
        )
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(
                np.repeat(np.arange(len(queries)), list(map(len, scores)))
            ),
            "doc_id": postings["doc_ids"][directory_row].values.take(
                np.concatenate(documents)
            ),
            "score": np.concatenate(scores),
        }
    )
