"""The no-random-access (NRA) top-k algorithm (Fagin, Lotem and Naor, 2001) over a shard's impact-sorted posting lists.

Posting lists are only read sequentially. A document's lower bound is its score from the postings read so far. Its
upper bound adds the next weighted impact of each list in which it has not yet been seen. A list whose next impact is
below the document's minimum possible impact (that of a single occurrence) cannot contain it and adds nothing.
"""

from typing import NamedTuple

import numpy as np

from gapcube.llm.batches import lengths_to_offsets, ranges_to_indices

# Number of postings read from each list in the first round, and the growth factor for later rounds.
FIRST_READ, READ_GROWTH = 128, 3


class ImpactLists(NamedTuple):
    """Concatenated posting lists, each sorted by descending impact. Documents are numbered in tie-break order."""

    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    least_impacts: np.ndarray


class Ranking(NamedTuple):
    """The top documents (unordered), their exact scores, and the number of postings read to determine both."""

    documents: np.ndarray
    scores: np.ndarray
    entries_read: int


def find_top_k_documents(
    shard: ImpactLists, list_ids: np.ndarray, weights: np.ndarray, k: int
) -> Ranking:
    """Return the ``k`` documents with the highest positive sum of weighted impacts over the given posting lists.

    The scan stops once every remaining candidate has equal lower and upper bounds, at which point top-k membership,
    ties and scores are all final.
    """
    cursors = shard.offsets[list_ids].astype(np.int64)
    ends = shard.offsets[list_ids + 1]
    lower = np.zeros(len(shard.least_impacts), np.int64)
    is_candidate = np.ones(len(lower), bool)
    seen_documents = seen_lists = np.zeros(0, np.int64)
    read_size, entries_read = max(k, FIRST_READ), 0
    while True:
        sizes = np.minimum(ends - cursors, read_size)
        postings = ranges_to_indices(cursors, sizes)
        cursors = cursors + sizes
        read_size = read_size * READ_GROWTH
        entries_read = entries_read + len(postings)
        posting_mask = is_candidate[shard.documents[postings]]
        postings = postings[posting_mask]
        list_indices = np.repeat(np.arange(len(list_ids)), sizes)[posting_mask]
        documents = shard.documents[postings]
        np.add.at(lower, documents, weights[list_indices] * shard.impacts[postings])

        next_impacts = np.where(
            cursors < ends, shard.impacts.take(cursors, mode="clip"), -1
        )
        seen_documents = np.append(seen_documents, documents)
        seen_lists = np.append(seen_lists, list_indices)
        affects_bound = is_candidate[seen_documents] & (
            next_impacts[seen_lists] >= shard.least_impacts[seen_documents]
        )
        seen_documents = seen_documents[affects_bound]
        seen_lists = seen_lists[affects_bound]
        upper = lower.copy()
        candidates = np.flatnonzero(is_candidate)
        upper[candidates] += _max_remaining_scores(
            next_impacts, weights, shard.least_impacts[candidates]
        )
        np.subtract.at(upper, seen_documents, (weights * next_impacts)[seen_lists])

        is_candidate[candidates] = _top_k_candidate_mask(
            lower[candidates], upper[candidates], k
        )
        if np.array_equal(lower[is_candidate], upper[is_candidate]):
            return Ranking(
                np.flatnonzero(is_candidate), lower[is_candidate], entries_read
            )


def _max_remaining_scores(
    next_impacts: np.ndarray, weights: np.ndarray, min_impacts: np.ndarray
) -> np.ndarray:
    """For each document, sum the next weighted impacts of all lists that could still contain it."""
    order = np.argsort(next_impacts)
    prefix_sums = lengths_to_offsets((weights * next_impacts)[order])
    return (
        prefix_sums[-1] - prefix_sums[np.searchsorted(next_impacts[order], min_impacts)]
    )


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of documents that can still reach the top ``k`` with a positive score. Lower indices win ties."""
    if len(lower) <= k:
        return upper > 0
    threshold = np.partition(lower, -k)[-k]
    kth_index = np.flatnonzero(lower == threshold)[
        k - np.count_nonzero(lower > threshold) - 1
    ]
    return (upper > 0) & (upper + (np.arange(len(upper)) <= kth_index) > threshold)
