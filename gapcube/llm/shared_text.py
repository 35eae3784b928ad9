"""Candidate filters for benchmark items that share text, such as a common instruction prefix or a run of zeros.

A window of shared text would collide with every item that contains it. Such a hit is therefore only used to locate
where each item's unique (non-shared) text would have to be, and a filter prunes in bulk the items whose unique text is
not there. The filters have no false negatives.

- If the unique text is long, its n-grams are looked up and counted. An edit breaks at most one disjoint n-gram and
  shifts later ones by at most one position, so a match within k edits keeps all but k, on diagonals at most k apart.
- If it is short relative to the allowed edits, n-grams are not selective. A lower bound on the edit distance is then
  computed for all such items at once, at a few microseconds each. Items whose unique text is barely longer than their
  edit budget are near-duplicates of each other, and are all verified.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gapcube.llm.batches import lengths_to_offsets, ranges_to_indices
from gapcube.llm.edit_distance import WORD_CHARS, MultiPatternMatcher

# Text is shared if it lies in a window of SHARED_CHARS characters that occurs more than SHARED_TIMES times in the items.
SHARED_CHARS, SHARED_TIMES = 24, 8

# Each item uses the largest size at which its unique text holds at least SPARE_GRAMS more n-grams than allowed edits.
GRAM_SIZES, SPARE_GRAMS = range(4, 9), 6

# A text with more hits than this first has its hits deduplicated by surrounding context.
MANY_HITS = 256

PLACES_PER_STEP = 1 << 16
POSTINGS_PER_STEP = 1 << 18
DISTANCES_PER_STEP = 1 << 13

# Multiplier for packing an index and a possibly negative position into one sortable integer.
POSITION_SPAN = 1 << 36

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class ItemBatch(NamedTuple):
    """Concatenated item ``symbols`` and their ``shared`` mask, with per-item ``offsets`` and ``allowed`` edit counts."""

    symbols: np.ndarray
    shared: np.ndarray
    offsets: np.ndarray
    allowed: np.ndarray

    def own_extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the item-relative start and stop of each item's unique text, or of the whole item if it has none."""
        unique_positions = np.append(np.flatnonzero(~self.shared), 0)
        bounds = np.searchsorted(unique_positions[:-1], self.offsets)
        has_unique = np.diff(bounds) > 0
        starts = self.offsets[:-1]
        stops = np.where(
            has_unique, unique_positions[bounds[1:] - 1] + 1, self.offsets[1:]
        )
        return (
            np.where(has_unique, unique_positions[bounds[:-1]], starts) - starts,
            stops - starts,
        )


class SharedSegments(NamedTuple):
    """Shared text segments: item indices (``owners``), offsets in the item (``skips``) and prefix hashes (``openings``)."""

    owners: np.ndarray
    skips: np.ndarray
    openings: np.ndarray


class StartRanges(NamedTuple):
    """Candidate ``items``, each with the lowest and highest start position an unedited segment of a match can imply."""

    items: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class CandidateFilter(ABC):
    """Prunes the items in the sorted ``item_indices`` based on their text from ``span_starts`` to ``span_stops``."""

    def __init__(
        self,
        items: ItemBatch,
        segments: SharedSegments,
        item_indices: np.ndarray,
        span_starts: np.ndarray,
        span_stops: np.ndarray,
    ):
        segment_items, segment_offsets, prefix_hashes = (
            column[np.isin(segments.owners, item_indices)] for column in segments
        )
        self._openings, prefix_ids = np.unique(prefix_hashes, return_inverse=True)
        self._nearest, self._farthest = (
            np.full(len(self._openings), sentinel)
            for sentinel in (POSITION_SPAN, -POSITION_SPAN)
        )
        np.minimum.at(
            self._nearest,
            prefix_ids,
            span_starts[segment_items] - segment_offsets - items.allowed[segment_items],
        )
        np.maximum.at(
            self._farthest,
            prefix_ids,
            span_stops[segment_items] - segment_offsets + items.allowed[segment_items],
        )
        self._allowed = items.allowed

    def start_ranges(
        self, symbols: np.ndarray, hits: np.ndarray, prefix_hashes: np.ndarray
    ) -> Iterator[StartRanges]:
        """Yield candidate start ranges, in bounded batches, for items of which a hit is an unedited segment."""
        is_known = np.isin(prefix_hashes, self._openings)
        prefix_ids = np.searchsorted(self._openings, prefix_hashes[is_known])
        starts = hits[is_known] + self._nearest[prefix_ids]
        stops = hits[is_known] + self._farthest[prefix_ids]
        order = np.argsort(starts)
        return self._search(symbols, starts[order], stops[order])

    @abstractmethod
    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[StartRanges]:
        """Yield start ranges for matches whose checked span lies in one of the ranges, which may be out of bounds."""


class NgramFilter(CandidateFilter):
    """Filters items by counting matches of the disjoint, fixed-size n-grams of their unique text."""

    def __init__(
        self,
        items: ItemBatch,
        segments: SharedSegments,
        item_indices: np.ndarray,
        size: int,
    ):
        span_starts, span_stops = items.own_extents()
        super().__init__(items, segments, item_indices, span_starts, span_stops)
        gram_counts = (span_stops - span_starts)[item_indices] // size
        gram_items = np.repeat(item_indices, gram_counts)
        gram_offsets = span_starts[gram_items] + size * ranges_to_indices(
            np.zeros_like(gram_counts), gram_counts
        )
        starts = items.offsets[gram_items] + gram_offsets
        shared_cumsum = lengths_to_offsets(items.shared)
        has_unique = shared_cumsum[starts + size] - shared_cumsum[starts] < size
        self._size = size
        self._owners = gram_items[has_unique].astype(np.int32)
        self._skips = gram_offsets[has_unique].astype(np.int32)
        self._needed = (
            np.bincount(self._owners, minlength=len(items.allowed)) - items.allowed
        )
        self._grams, gram_ids = np.unique(
            pack_symbols(items.symbols, starts[has_unique], size), return_inverse=True
        )
        self._kinds, self._edges = gram_ids.astype(np.int32), np.append(
            np.searchsorted(self._owners, item_indices), len(gram_ids)
        )

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[StartRanges]:
        for batch in _split_by_weight(
            np.minimum(np.diff(starts, append=starts[-1:]), stops - starts),
            PLACES_PER_STEP,
        ):
            merged_starts, merged_stops = _merge_ranges(starts[batch], stops[batch])
            positions = ranges_to_indices(merged_starts, merged_stops - merged_starts)
            grams = pack_symbols(symbols, positions, self._size)
            order = np.argsort(grams)
            positions, grams = positions[order], grams[order]
            lows, highs = (
                np.searchsorted(grams, self._grams, side) for side in ("left", "right")
            )
            match_counts = (highs - lows)[self._kinds]
            for item_slice in _split_by_weight(
                np.add.reduceat(match_counts, self._edges[:-1]), POSTINGS_PER_STEP
            ):
                start, stop = self._edges[[item_slice.start, item_slice.stop]]
                matched = start + np.flatnonzero(match_counts[start:stop])
                diagonal_bases = (
                    self._owners[matched].astype(np.int64) * POSITION_SPAN
                    + POSITION_SPAN // 2
                    - self._skips[matched]
                )
                match_positions = positions[
                    ranges_to_indices(lows[self._kinds[matched]], match_counts[matched])
                ]
                yield self._full_bands(
                    np.sort(
                        np.repeat(diagonal_bases, match_counts[matched])
                        + match_positions
                    )
                )

    def _full_bands(self, diagonals: np.ndarray) -> StartRanges:
        """Return the diagonal bands with enough n-gram matches for their item. ``diagonals`` must be sorted."""
        item_indices = diagonals // POSITION_SPAN
        last_indices = np.arange(len(item_indices)) + self._needed[item_indices] - 1
        max_edits = self._allowed[item_indices]
        has_enough = (last_indices < len(item_indices)) & (
            diagonals.take(last_indices, mode="clip") - diagonals <= max_edits
        )
        lows, highs = _merge_ranges(
            diagonals[last_indices[has_enough]] - max_edits[has_enough],
            diagonals[has_enough] + max_edits[has_enough],
        )
        return StartRanges(
            lows // POSITION_SPAN,
            *(bounds % POSITION_SPAN - POSITION_SPAN // 2 for bounds in (lows, highs))
        )


class EditDistanceFilter(CandidateFilter):
    """Filters items by a lower bound: the sum of their disjoint chunks' minimum edit distances in a text window."""

    def __init__(
        self, items: ItemBatch, segments: SharedSegments, item_indices: np.ndarray
    ):
        # Padding a chunk with adjacent shared text costs nothing and anchors the unique text to its position.
        span_starts, span_stops = items.own_extents()
        span_starts = np.clip(span_stops - WORD_CHARS, 0, span_starts)
        span_stops = np.clip(
            span_starts + WORD_CHARS, span_stops, np.diff(items.offsets)
        )
        super().__init__(items, segments, item_indices, span_starts, span_stops)
        self._numbers = item_indices
        self._firsts = span_starts[item_indices]
        self._extents = (span_stops - span_starts)[item_indices]
        chunk_counts = -(-self._extents // WORD_CHARS)
        chunk_offsets = WORD_CHARS * ranges_to_indices(
            np.zeros_like(chunk_counts), chunk_counts
        )
        starts = (
            np.repeat(items.offsets[item_indices] + self._firsts, chunk_counts)
            + chunk_offsets
        )
        lengths = np.minimum(
            np.repeat(self._extents, chunk_counts) - chunk_offsets, WORD_CHARS
        )
        self._parts = MultiPatternMatcher(items.symbols, starts, lengths)
        self._edges = lengths_to_offsets(chunk_counts)

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[StartRanges]:
        # Each window is long enough to contain any match whose checked span starts in its first ``stride`` positions.
        max_edits = self._allowed[self._numbers]
        min_length = self._extents.min()
        stride = int((self._farthest - self._nearest).max() - min_length + 1)
        merged_starts, merged_stops = _merge_ranges(starts, stops - min_length + 1)
        window_counts = -((merged_starts - merged_stops) // stride)
        window_starts = np.repeat(
            merged_starts, window_counts
        ) + stride * ranges_to_indices(np.zeros_like(window_counts), window_counts)
        for batch in _split_by_weight(
            np.full(len(window_starts), self._edges[-1]), DISTANCES_PER_STEP
        ):
            positions = window_starts[batch, None] + np.arange(
                stride + (self._extents + max_edits).max()
            )
            distances = self._parts.fewest_edits(symbols.take(positions, mode="clip"))
            window_indices, candidates = np.nonzero(
                np.add.reduceat(distances, self._edges[:-1], axis=1) <= max_edits
            )
            min_starts = window_starts[batch][window_indices] - self._firsts[candidates]
            yield StartRanges(
                self._numbers[candidates],
                min_starts - max_edits[candidates],
                min_starts + stride + max_edits[candidates],
            )


def build_candidate_filters(
    items: ItemBatch, segments: SharedSegments
) -> list[CandidateFilter]:
    """Build candidate filters so that each item with a shared segment is covered by exactly one."""
    item_indices = np.unique(segments.owners)
    unique_lengths = np.diff(lengths_to_offsets(~items.shared)[items.offsets])
    gram_sizes = np.minimum(
        unique_lengths // (items.allowed + SPARE_GRAMS), GRAM_SIZES[-1]
    )[item_indices]
    fallback_items = item_indices[gram_sizes < GRAM_SIZES[0]]
    length_buckets = np.log2(np.diff(items.offsets)[fallback_items]).astype(int)
    return [
        *(
            NgramFilter(items, segments, item_indices[gram_sizes == size], size)
            for size in GRAM_SIZES
            if size in gram_sizes
        ),
        *(
            EditDistanceFilter(
                items, segments, fallback_items[length_buckets == bucket]
            )
            for bucket in np.unique(length_buckets)
        ),
    ]


def pack_symbols(symbols: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` (at most 8) symbols starting at each position in ``places`` into one integer."""
    packed = np.zeros(len(places), np.uint64)
    for offset in range(width):
        packed = packed << 8 | symbols.take(places + offset, mode="clip")
    return packed


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def shared_text_mask(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the item symbols that belong to shared text."""
    starts = ranges_to_indices(
        offsets[:-1], np.maximum(np.diff(offsets) - SHARED_CHARS + 1, 0)
    )
    hashes = _hash_ranges(symbols, starts, starts + SHARED_CHARS)
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    frequent_starts = starts[counts[hash_ids] > SHARED_TIMES]
    return ranges_to_mask(len(symbols), frequent_starts, frequent_starts + SHARED_CHARS)


def deduplicate_hits(
    symbols: np.ndarray, offsets: np.ndarray, hits: np.ndarray, reach: int
) -> np.ndarray:
    """Deduplicate sorted hits by their context within ``reach``, keeping the first, in each text with many hits."""
    bounds = np.searchsorted(hits, offsets)
    is_first = np.ones(len(hits), bool)
    for text_index in np.flatnonzero(np.diff(bounds) > MANY_HITS):
        hit_slice = slice(*bounds[text_index : text_index + 2])
        text = symbols[offsets[text_index] : offsets[text_index + 1]]
        positions = hits[hit_slice] - offsets[text_index]
        left_lengths = np.minimum(positions, reach)
        context_hashes = _hash_ranges(
            text, positions - left_lengths, np.minimum(positions + reach, len(text))
        ).view(np.int64)
        is_first[hit_slice] = False
        is_first[hit_slice][
            np.unique(context_hashes + left_lengths, return_index=True)[1]
        ] = True
    return hits[is_first]


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. ``starts`` must be sorted."""
    max_stops = np.maximum.accumulate(stops)
    is_new_range = starts > np.append(np.iinfo(np.int64).min, max_stops)[:-1]
    return starts[is_new_range], max_stops[np.roll(is_new_range, -1)]


def _split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into consecutive slices whose total weight exceeds ``limit`` by at most one element's weight."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def _hash_ranges(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range using prefix sums."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum((symbols + np.uint64(1)) * powers[:-1])
    )
    return (prefix_sums[stops] - prefix_sums[starts]) * powers[len(symbols) - starts]
