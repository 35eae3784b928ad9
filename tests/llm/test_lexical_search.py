import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapcube.llm import nra
from gapcube.llm.batches import lengths_to_offsets
from gapcube.llm.lexical_search import (
    DIRECTORY_TERM,
    Bm25,
    build_index,
    search,
    extract_terms,
)
from gapcube.llm.queries import benchmark_search
from gapcube.llm.queries_sql import BENCHMARK_SEARCH
from gapcube.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, sort_rows, random_text
from tests.support import assert_matches_sql, collect_sorted

QUERY_SCHEMA = "query_id long, text string"


def plain_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_search(docs, queries, k: int, k1: int = 20, b: int = 50) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(plain_terms(text)))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    rows = []
    for query_id in {query_id for query_id, _ in queries}:
        terms = {
            term
            for row_id, text in queries
            if row_id == query_id
            for term in plain_terms(text)
        }
        scored = []
        for doc_id, counts in doc_term_counts:
            norm = 100 - b + b * counts.total() * n_docs // n_terms
            weights = {
                t: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
                for t in terms & set(counts)
            }
            score = sum(
                w * (10**9 * counts[t] // (1000 * counts[t] + k1 * norm))
                for t, w in weights.items()
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sort_rows(rows)


def make_impact_lists(impacts: np.ndarray, min_impacts: np.ndarray) -> nra.ImpactLists:
    """Build impact-ordered posting lists from a term-document matrix, where 0 means the term is absent."""
    postings = [
        np.argsort(-row, kind="stable")[: np.count_nonzero(row)] for row in impacts
    ]
    values = np.concatenate([row[doc_ids] for row, doc_ids in zip(impacts, postings)])
    return nra.ImpactLists(
        lengths_to_offsets(list(map(len, postings))),
        np.concatenate(postings),
        values,
        min_impacts,
    )


@given(st.lists(st.text("aZ9 _.\x00éİ\U0001f600", max_size=12)))
@settings(deadline=None)
def test_extracted_terms_match_reference_regex(texts):
    assert extract_terms(pa.array(["x", *texts], pa.string())[1:]).to_pylist() == list(
        map(plain_terms, texts)
    )


@pytest.mark.parametrize("seed", range(40))
def test_top_k_matches_exhaustive_ranking_including_ties(monkeypatch, seed):
    monkeypatch.setattr(nra, "FIRST_READ", 1)
    monkeypatch.setattr(nra, "READ_GROWTH", 1 + seed % 2)
    rng = np.random.default_rng(seed)
    n_terms = rng.integers(1, 7)
    n_docs = rng.integers(1, 200)
    k = rng.integers(1, 12)
    min_impacts = rng.integers(1, 4, n_docs)
    impacts = (min_impacts + rng.integers(0, 1 + seed % 5, (n_terms, n_docs))) * (
        rng.random((n_terms, n_docs)) < 0.5
    )
    impacts[:, 0] = min_impacts[0]
    weights = rng.integers(0, 4, n_terms)
    result = nra.find_top_k_documents(
        make_impact_lists(impacts, min_impacts), np.arange(n_terms), weights, k
    )
    expected = sorted(
        (-score, doc_id) for doc_id, score in enumerate(weights @ impacts) if score
    )[:k]
    assert sorted(zip(-result.scores, result.documents)) == expected


def test_top_k_terminates_early_once_scores_and_ties_are_resolved():
    n_docs = 100_000
    descending_impacts = np.tile(np.arange(n_docs, 0, -1), (3, 1))
    tied_impacts = np.full((3, n_docs), 7)
    for impacts in (descending_impacts, tied_impacts):
        result = nra.find_top_k_documents(
            make_impact_lists(impacts, np.ones(n_docs, int)),
            np.arange(3),
            np.array([5, 2, 1]),
            10,
        )
        assert (
            result.documents.tolist() == list(range(10))
            and result.entries_read == 3 * nra.FIRST_READ
        )


@pytest.mark.parametrize(
    ("shard_bytes", "block_size", "k1", "b"),
    [(1 << 24, 1 << 20, 20, 50), (20_000, 60, 12, 75)],
)
def test_search_matches_brute_force_with_edge_cases_and_duplicate_skew(
    spark, shard_bytes, block_size, k1, b
):
    rng = random.Random(3)
    docs = [
        (
            doc_id,
            "Ba KE, mo" if doc_id % 3 == 0 else random_text(rng, rng.randint(1, 80)),
        )
        for doc_id in range(900)
    ]
    docs += [*edge_case_rows(), (None, "Ba KE, mo")]
    queries = [(query_id, random_text(rng, 12)) for query_id in range(8)]
    queries += [
        (8, "ba ba ke mo"),
        (8, "ba ba ke mo"),
        (9, None),
        (10, ""),
        (11, "unheard"),
        (12, "one"),
        (12, "row"),
    ]
    queries += [(None, "\U0001f600 " + "x" * 50_000), (13, random_text(rng, 3000))]
    index_df = materialize(
        build_index(documents(spark, docs), Bm25(k1, b), shard_bytes)
    )
    result_df = search(
        index_df, documents(spark, queries, QUERY_SCHEMA), 20, block_size
    )
    assert collect_sorted(result_df) == reference_search(docs, queries, 20, k1, b)
    assert index_df.filter(
        "term != '' AND impacts != sort_array(impacts, false)"
    ).isEmpty()
    assert (index_df.filter(index_df.term == DIRECTORY_TERM).count() > 3) == (
        shard_bytes < 1 << 24
    )


def test_empty_index_or_queries_return_no_results(spark):
    for docs, queries in [
        ([], [(1, "a")]),
        ([(1, None), (2, "!")], [(1, "a")]),
        ([(1, "a")], []),
    ]:
        assert search(
            build_index(documents(spark, docs)), documents(spark, queries, QUERY_SCHEMA)
        ).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        benchmark_search(spark, medium_dir), BENCHMARK_SEARCH, medium_dir
    )
