"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A query uses a heap
to traverse cells by summed distance, and the resulting candidates are reranked using their original vectors.

The largest inner products mostly come from high-norm vectors. When norms vary, vectors are therefore grouped into
norm buckets (shells), each with its own centroids, and centroids of higher-variance clusters are treated as closer.

Cells are concatenated and split into equal-sized shards, so an oversized cell spans several. A query is routed only
to the shards containing its cells, and each shard is replicated once per block of queries routed to it. Each task
therefore holds one shard and one query block, regardless of skew in the vectors or queries.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcube.llm.batches import lengths_to_offsets
from gapcube.llm.sampling import seeded_sample
from gapcube.llm.skew import join_salted, salt, collect_salt_mask
from gapcube.scratch import materialize, materialize_counting

# Codebook size scales with the table to target this many rows per cell, up to about a million cells.
ROWS_PER_CELL = 32
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 15

# Norm quantiles considered as bucket boundaries, and the factor by which each must exceed the previous one to be used.
SHELL_QUANTILES = (0.2, 0.5, 0.8, 0.95)
SHELL_STEP = 1.06

# A centroid is ranked by its best vectors, which score about this many standard deviations above it.
OPTIMISM_FACTOR = 2.5

# Number of queries scored against a shard per batch.
QUERIES_PER_STEP = 256

_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Codebook:
    """The centroids for one half of a vector, each with its norm bucket and per-component standard deviation."""

    centroids: np.ndarray
    shells: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        buckets: np.ndarray,
        num_centroids: int,
        rng: np.random.Generator,
    ) -> "Codebook":
        parts, num_buckets = [], buckets.max() + 1
        for bucket in range(num_buckets):
            bucket_points = points[buckets == bucket]
            centroids = _fit_k_means(
                bucket_points, math.ceil(num_centroids / num_buckets), rng
            )
            labels = _nearest(bucket_points, centroids)
            squared_errors = np.bincount(
                labels,
                ((bucket_points - centroids[labels]) ** 2).mean(axis=1),
                len(centroids),
            )
            cluster_sizes = np.bincount(labels, minlength=len(centroids)).clip(1)
            parts.append(
                (
                    centroids,
                    np.full(len(centroids), bucket),
                    np.sqrt(squared_errors / cluster_sizes),
                )
            )
        return cls(*map(np.concatenate, zip(*parts)))

    def __len__(self) -> int:
        return len(self.centroids)

    def codes(self, points: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid within its norm bucket."""
        codes = np.zeros(len(points), np.int32)
        for bucket in np.unique(buckets):
            centroid_ids = np.flatnonzero(self.shells == bucket)
            codes[buckets == bucket] = centroid_ids[
                _nearest(points[buckets == bucket], self.centroids[centroid_ids])
            ]
        return codes

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Estimate the negated maximum inner product between the query and each centroid's vectors."""
        return -(
            self.centroids @ query
            + OPTIMISM_FACTOR * np.linalg.norm(query) * self.spreads
        )


@dataclass(frozen=True)
class Quantiser:
    """A codebook for each half of a vector, plus the boundaries between norm buckets.

    Cell ``i * len(second) + j`` corresponds to the centroid pair (i, j).
    """

    first: Codebook
    second: Codebook
    shell_norms: Sequence[float] = ()

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Quantiser":
        rng = np.random.default_rng(seed)
        quantiles = np.quantile(
            np.linalg.norm(sample, axis=1), SHELL_QUANTILES, method="lower"
        )
        boundaries = quantiles[1:][quantiles[1:] > SHELL_STEP * quantiles[:-1]].tolist()
        buckets = _assign_norm_buckets(sample, boundaries)
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(Codebook.fit(half, buckets, num_centroids, rng) for half in halves),
            boundaries,
        )

    @property
    def width(self) -> int:
        return self.first.centroids.shape[1] + self.second.centroids.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        buckets, (left, right) = _assign_norm_buckets(
            vectors, self.shell_norms
        ), np.array_split(vectors, 2, axis=1)
        return self.first.codes(left, buckets) * len(self.second) + self.second.codes(
            right, buckets
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centroid distances for each half of the query. A cell's distance is the sum of its two."""
        left, right = np.array_split(query, 2)
        return self.first.distances(left), self.second.distances(right)

    def traverse(
        self, query: np.ndarray, cell_sizes: list[int], budget: int
    ) -> list[int]:
        """Return non-empty cells, nearest first, stopping once they cover ``budget`` entries."""
        rows, columns = (
            sorted(zip(half.tolist(), range(len(half))))
            for half in self.distances(query)
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        visited = []
        while heap and budget > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row][1] * len(columns) + columns[column][1]
            if cell_sizes[cell]:
                visited.append(cell)
                budget -= cell_sizes[cell]
            # Each pair is pushed only once, by a predecessor whose distance is no greater.
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))
        return visited


@dataclass(frozen=True)
class MultiIndex:
    """The materialized ``entries`` (``vec_id``, ``embedding``, ``cell``), their quantiser and the size of each cell."""

    entries: DataFrame
    quantiser: Quantiser
    cell_sizes: np.ndarray


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate to one ``embedding`` per ``vec_id``.

    A row is invalid if its id is null, or if its vector is null, all zeros, or has a null or non-finite component.
    For duplicate ids, the lexicographically smallest vector is kept.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, sample_size: int = 32_768, seed: int = 42
) -> MultiIndex:
    """Index all valid vectors, fitting the codebooks on a sample of at most ``sample_size``.

    Shorter vectors are treated as zero-padded to the largest dimension.
    """
    valid_df = materialize(get_valid_vectors(vectors))
    num_vectors, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = max(dim or 0, 2)
    sample_table = seeded_sample(valid_df, ["vec_id"], sample_size, seed).toArrow()
    sample = (
        _to_matrix(sample_table["embedding"], dim)
        if len(sample_table)
        else np.zeros((1, dim))
    )
    quantiser = Quantiser.fit(
        sample, min(math.isqrt(num_vectors // ROWS_PER_CELL) + 1, MAX_CENTROIDS), seed
    )

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(embeddings, dim)))

    entries = materialize(valid_df.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, quantiser, cell_sizes)


def estimate_search_budget(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, probes: int = 256
) -> int:
    """Estimate the minimum number of entries a query must scan to reach ``recall`` on its true top ``k``.

    Ground truth comes from a brute-force search of the whole index for a sample of at most ``probes`` queries.
    """
    quantiser = index.quantiser
    sample = seeded_sample(
        get_valid_vectors(queries), ["vec_id"], probes, seed=0
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"], quantiser.width)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _Shard(pa.table(batch), quantiser.width)
            yield shard.best(
                query_ids, query_vectors, query_vectors @ shard.vectors.T, k
            )

    ground_truth_df = _top_k_per_query(
        index.entries.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    )
    true_cells = dict(
        ground_truth_df.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    depths = []
    for query_id, vector in zip(query_ids.tolist(), query_vectors):
        order = np.argsort(np.add.outer(*quantiser.distances(vector)), axis=None)
        entries_before = np.empty_like(index.cell_sizes)
        entries_before[order] = lengths_to_offsets(index.cell_sizes[order])[:-1]
        depths.extend(entries_before[true_cells.get(query_id, [])])
    return max(int(np.quantile(depths or [0], recall, method="inverted_cdf")), k) + 1


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Find each query's top ``k`` among the ``budget`` entries in its nearest cells, excluding its own ``vec_id``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product.
    Ties are broken by the smaller id. Cells are always scanned in full, and a query returns all other entries if
    there are at most ``k``. Queries are filtered and deduplicated by :func:`get_valid_vectors`.
    """
    quantiser = index.quantiser
    cell_sizes = index.cell_sizes
    cell_offsets = lengths_to_offsets(cell_sizes)

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (cell_offsets[cell_ids] + hashes.to_numpy() % cell_sizes[cell_ids])
            // shard_rows
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        for batch in batches:
            for row, vector in enumerate(
                _to_matrix(batch["embedding"], quantiser.width)
            ):
                visited = np.sort(
                    np.array(
                        quantiser.traverse(vector, sizes, max(budget, k + 1)), np.int32
                    )
                )
                shards, cells = _group_cells_by_shard(visited, cell_offsets, shard_rows)
                yield batch.take(np.full(len(shards), row)).append_column(
                    "shard", shards
                ).append_column("cells", cells)

    def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
        shard = _Shard(entries, quantiser.width)
        starts = range(0, max(len(query_block), 1), QUERIES_PER_STEP)
        return pa.Table.from_batches(
            [
                shard.rerank(query_block.slice(start, QUERIES_PER_STEP), k)
                for start in starts
            ]
        )

    queries, num_queries = materialize_counting(
        get_valid_vectors(queries).select("*", salt("vec_id"))
    )
    # Queries are small but expensive to process, so partition by row count instead of Spark's default of data size.
    partitioned_df = queries.repartition(num_queries // QUERIES_PER_STEP + 1)
    routed_df = materialize(
        partitioned_df.mapInArrow(
            route_queries,
            f"{partitioned_df.schema.toDDL()}, shard long, cells array<int>",
        )
    )
    block_counts_df = routed_df.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"), collect_salt_mask()
    )
    task_key = (F.shiftleft("shard", 32) + F.col("block")).alias("task")
    routed_df = join_salted(routed_df, block_counts_df, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    entries = index.entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    ).join(block_counts_df, "shard")
    entries = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cogrouped = (
        routed_df.select(task_key, "vec_id", "embedding", "cells")
        .groupBy("task")
        .cogroup(
            entries.select(task_key, "vec_id", "embedding", "cell").groupBy("task")
        )
    )
    return _top_k_per_query(
        cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and run :func:`search` with the budget estimated for ``recall``. Either input may be empty."""
    index = build_index(vectors)
    return search(index, queries, k, estimate_search_budget(index, queries, k, recall))


class _Shard:
    """A subset of the index entries, held in task memory and sorted by cell."""

    def __init__(self, entries: pa.Table, dim: int):
        entries = entries.sort_by("cell")
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _to_matrix(entries["embedding"], dim)

    def rerank(self, query_batch: pa.Table, k: int) -> pa.RecordBatch:
        """Score each cell against the queries routed to it, using one matrix multiplication per cell."""
        queries = _to_matrix(query_batch["embedding"], self.vectors.shape[1])
        cells = pc.list_flatten(query_batch["cells"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(query_batch)),
            pc.list_value_length(query_batch["cells"]).to_numpy(),
        )
        order = np.argsort(cells)
        unique_cells, group_starts = np.unique(cells[order], return_index=True)
        starts, ends = (
            np.searchsorted(self.cells, unique_cells, side)
            for side in ("left", "right")
        )
        scores = np.full((len(query_batch), len(self.ids)), np.nan)
        for rows, start, end in zip(
            np.split(query_indices[order], group_starts[1:]), starts, ends
        ):
            scores[rows, start:end] = queries[rows] @ self.vectors[start:end].T
        return self.best(query_batch["vec_id"].to_numpy(), queries, scores, k)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` entries, ignoring those with a NaN score.

        Matrix multiplication can round identical vectors differently, so candidates are rescored with a fixed
        summation order.
        """
        tolerance = 1e-12 * np.abs(self.vectors).max(initial=0.0)
        result_query_ids = []
        result_indices = []
        result_scores = []
        for query_id, query, row in zip(query_ids, queries, scores):
            candidates = np.flatnonzero(~np.isnan(row) & (self.ids != query_id))
            if len(candidates) > k:
                candidates = candidates[
                    row[candidates]
                    >= np.partition(row[candidates], -k)[-k]
                    - tolerance * np.abs(query).sum()
                ]
            exact_scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((self.ids[candidates], -exact_scores))[:k]
            result_query_ids.extend([query_id] * len(top_k))
            result_indices.extend(candidates[top_k])
            result_scores.extend(exact_scores[top_k])
        columns = [
            np.array(result_query_ids, np.int64),
            self.ids[result_indices],
            self.cells[result_indices],
            np.array(result_scores, float),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "cell", "score"])


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_rows: int
) -> tuple[pa.Array, pa.ListArray]:
    """Return the shards that overlap ``cells`` and the cells in each. ``cells`` must be sorted in ascending order."""
    first_shards = cell_offsets[cells] // shard_rows
    shards_per_cell = (cell_offsets[cells + 1] - 1) // shard_rows - first_shards + 1
    shard_ids = np.repeat(
        first_shards - lengths_to_offsets(shards_per_cell)[:-1], shards_per_cell
    ) + np.arange(shards_per_cell.sum())
    shards, counts = np.unique(shard_ids, return_counts=True)
    return pa.array(shards), pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), np.repeat(cells, shards_per_cell)
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to ``dim``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dim]


def _assign_norm_buckets(
    vectors: np.ndarray, boundaries: Sequence[float]
) -> np.ndarray:
    return np.searchsorted(boundaries, np.linalg.norm(vectors, axis=1), "right")


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with a fixed number of Lloyd iterations.

    Unconverged centroids slow the search but do not lower recall, because the budget is calibrated on measured recall.
    """
    centroids = rng.permutation(np.unique(points, axis=0))[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids
