import math

import numpy as np
import pytest

from gapcube.llm.multi_index import (
    Codebook,
    Quantiser,
    estimate_search_budget,
    build_index,
    find_nearest_neighbours,
    search,
)
from gapcube.llm.queries import nearest_embeddings
from tests.llm.corpus import documents, read_table_rows
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, query_ids, k: int) -> list[tuple]:
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    neighbours = []
    for query_id in query_ids:
        candidates = (
            (-math.fsum(vectors[query_id] * v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    """Generate clustered vectors with varying norms. A third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((20, 9)) * rng.uniform(0.5, 2, (20, 1))
    vectors = centroids[rng.integers(20, size=1500)] + 0.15 * rng.standard_normal(
        (1500, 9)
    )
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(spark, clustered):
    return build_index(documents(spark, clustered, SCHEMA), sample_size=500)


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    subspace_centroids = [rng.standard_normal(shape) for shape in ((7, 3), (5, 2))]
    quantiser = Quantiser(
        *(
            Codebook(centroids, np.zeros(len(centroids)), rng.random(len(centroids)))
            for centroids in subspace_centroids
        )
    )
    query = rng.random(5)
    expected_order = np.argsort(
        np.add.outer(*quantiser.distances(query)), axis=None
    ).tolist()
    assert quantiser.traverse(query, [2] * 35, budget=1000) == expected_order
    assert quantiser.traverse(query, [2] * 35, budget=7) == expected_order[:4]


def test_full_traversal_is_exact_regardless_of_shard_and_block_size(
    spark, clustered, index
):
    queries_df = documents(spark, clustered[::50], SCHEMA)
    actual = collect_sorted(
        search(index, queries_df, k=10, budget=1500, shard_rows=97, block_rows=8)
    )
    expected = brute_force_knn(clustered, range(0, 1500, 50), 10)
    assert index.cell_sizes.sum() == 1500 and index.cell_sizes.max() >= 500
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_estimated_budget_generalises_to_other_queries_and_prunes_most_entries(
    spark, clustered, index
):
    queries_df = documents(spark, clustered[1::6], SCHEMA)
    budget = estimate_search_budget(index, queries_df, k=10, recall=0.97, probes=100)
    assert budget < 750
    assert (
        recall(
            collect_sorted(search(index, queries_df, 10, budget)),
            brute_force_knn(clustered, range(1, 1500, 6), 10),
        )
        >= 0.9
    )


def test_prunes_most_entries_for_unclustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(5)
    rows = list(
        enumerate(
            (
                rng.standard_normal((6000, 32)) * rng.lognormal(0, 0.4, (6000, 1))
            ).tolist()
        )
    )
    index = build_index(documents(spark, rows, SCHEMA))
    queries_df = documents(spark, rows[::100], SCHEMA)
    budget = estimate_search_budget(
        index, documents(spark, rows[1::30], SCHEMA), k=10, recall=0.97
    )
    assert len(index.quantiser.shell_norms) == 3 and budget < len(rows) / 4
    assert (
        recall(
            collect_sorted(search(index, queries_df, 10, budget)),
            brute_force_knn(rows, range(0, 6000, 100), 10),
        )
        >= 0.95
    )


def test_unit_vectors_use_one_shell_and_extreme_norms_map_to_cells():
    vectors = np.random.default_rng(0).standard_normal((500, 4))
    unit_quantiser = Quantiser.fit(
        vectors / np.linalg.norm(vectors, axis=1)[:, None], 8, 0
    )
    raw_quantiser = Quantiser.fit(vectors, 8, 0)
    assert (
        unit_quantiser.shell_norms == []
        and len(unit_quantiser.first) == len(raw_quantiser.first) == 8
    )
    rows, columns = np.divmod(
        raw_quantiser.cells(vectors[:1] * [[1e-30], [1e30]]), len(raw_quantiser.second)
    )
    assert (
        raw_quantiser.first.shells[rows].tolist()
        == raw_quantiser.second.shells[columns].tolist()
        == [0, 3]
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_rows = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (10, []),
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (2, [5.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = documents(spark, rows + invalid_rows, SCHEMA)
    actual = collect_sorted(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"), k=20)
    )
    assert actual == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (2, 1, 1, 2.0), (2, 2, 3, 0.0)]


def test_empty_vectors_or_queries_return_no_results(spark):
    non_empty_df = documents(spark, [(1, [1.0, 2.0])], SCHEMA)
    empty_df = documents(spark, [], SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, non_empty_df, k=3).collect()
        == find_nearest_neighbours(non_empty_df, empty_df, k=3).collect()
        == []
    )


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    actual = collect_sorted(nearest_embeddings(spark, data_dir))
    expected = brute_force_knn(rows, range(0, len(rows), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    vectors = dict(rows)
    assert all(
        score == pytest.approx(np.dot(vectors[q], vectors[v]), rel=1e-12)
        for q, _, v, score in actual
    )
