"""An index for approximate substring matching of short texts in long ones, based on the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step emits the current
symbol, and a random bit derived from the step and symbol decides whether to advance. Two walks misaligned by an edit
quickly resynchronize, so a small edit distance maps to a small Hamming distance. Each hash table samples a few
symbols of one embedding; windows that collide with an item in any table are verified by exact edit distance.

A window starts at every character of a text. Its size is the item length, rounded down to one of ``WINDOW_SIZES``.
Every hash key also includes the window's prefix. A window whose prefix is not indexed cannot collide, so it is not
embedded; neither is one that clearly has two edits right after its prefix. This filter causes no false negatives. An
item that allows k edits is split into k + 1 segments, and the suffix starting at each segment is indexed. Wherever the
edits fall, some segment has none and is either the last or followed by a segment with at most one.

A segment shared by many items would create a hot bucket. The keys of such hot segments are salted per segment, and a
window probes only the salts of the items that :mod:`gapcube.llm.shared_text` cannot rule out at that position.
"""

import unicodedata
from collections.abc import Container, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from gapcube.llm.batches import lengths_to_offsets, ranges_to_indices
from gapcube.llm.edit_distance import (
    boundary_edit_distance,
    substring_edit_distance,
    fewest_edits,
)
from gapcube.llm.shared_text import (
    POSITION_SPAN,
    ItemBatch,
    SharedSegments,
    ranges_to_mask,
    shared_text_mask,
    pack_symbols,
    build_candidate_filters,
    deduplicate_hits,
)
from gapcube.llm.short_items import SHORT_ITEM_CHARS, find_word_boundaries

TABLES_PER_EMBEDDING = 8
SYMBOLS_PER_TABLE = 4
WINDOW_SIZES = np.unique(np.round(4 * 1.25 ** np.arange(-6, 64)).astype(np.int64))
WINDOWS_PER_STEP = 2048

# A prefix of any length counts as shared text if its segment count exceeds both this number and this fraction of items.
HOT_PIECES, HOT_SHARE = 64, 1 / 16


class TextNormalizer:
    """Applies NFKC normalization and case folding, and collapses each run of non-alphanumerics into one space."""

    @cached_property
    def _is_word(self) -> np.ndarray:
        return np.strings.isalnum(np.arange(0x110000, dtype="<u4").view("<U1"))

    def codes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all normalized texts, with a space after every word, and each text's offsets."""
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() + " " for text in texts
        ]
        codes = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        in_word = self._is_word.take(codes)
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        lengths = [
            np.count_nonzero(mask)
            for mask in np.split(
                keep_mask, lengths_to_offsets(list(map(len, normalized)))[1:]
            )[:-1]
        ]
        return np.where(in_word, codes, np.uint32(ord(" ")))[
            keep_mask
        ], lengths_to_offsets(lengths)

    def text(self, text: str) -> str:
        return _decode_code_points(self.codes([text])[0]).strip()


class _PrefixFilter(NamedTuple):
    """A window prefilter for the segments with a given prefix length.

    ``may_open`` is a bitmap of prefix hashes. A signature is an array column that holds a prefix hash, the gap to the
    next segment and that segment's two halves. ``leads`` holds the signatures of regular segments by window size, and
    ``crowded_leads`` holds those of all hot segments.
    """

    may_open: np.ndarray
    leads: dict[int, np.ndarray]
    crowded_leads: np.ndarray


class WindowIndex:
    """Hash tables over the CGK embeddings of non-empty, normalized items.

    An item's prefix length is its segment length, capped at ``max_prefix_len`` (at most 16) characters.
    """

    def __init__(
        self,
        items: Sequence[str],
        max_edit_rate: float,
        max_prefix_len: int,
        num_embeddings: int,
        seed: int,
    ):
        self._items = list(items)
        self._walks = num_embeddings
        self._seed = seed
        codes, offsets = to_code_points(items)
        symbols = codes.astype(np.uint8)
        lengths = np.diff(offsets)
        self._allowed = (lengths * max_edit_rate).astype(np.int64)
        segment_counts = self._allowed + 1
        self._owners = item_indices = np.repeat(np.arange(len(items)), segment_counts)
        self._skips = (
            ranges_to_indices(np.zeros_like(segment_counts), segment_counts)
            * lengths[item_indices]
            // segment_counts[item_indices]
        )
        self._sizes = WINDOW_SIZES[
            np.searchsorted(WINDOW_SIZES, lengths[item_indices] - self._skips, "right")
            - 1
        ]
        starts = offsets[item_indices] + self._skips
        prefix_lens = np.minimum(lengths // segment_counts, max_prefix_len)[
            item_indices
        ]
        self._piece_openings = np.zeros(len(starts), np.uint64)
        for prefix_len in np.unique(prefix_lens).tolist():
            np.copyto(
                self._piece_openings,
                self._openings(symbols, prefix_len)[starts],
                where=prefix_lens == prefix_len,
            )

        _, prefix_ids, prefix_counts = np.unique(
            self._piece_openings, return_inverse=True, return_counts=True
        )
        is_frequent = prefix_counts[prefix_ids] > max(
            HOT_PIECES, HOT_SHARE * len(items)
        )
        shared_mask = shared_text_mask(symbols, offsets) | ranges_to_mask(
            len(symbols), starts[is_frequent], (starts + prefix_lens)[is_frequent]
        )
        shared_chars = np.diff(
            lengths_to_offsets(shared_mask)[[starts, starts + prefix_lens]], axis=0
        )[0]
        self._is_crowded = is_hot = 2 * shared_chars >= prefix_lens
        hot_segments = SharedSegments(
            item_indices[is_hot], self._skips[is_hot], self._piece_openings[is_hot]
        )
        self._screens = build_candidate_filters(
            ItemBatch(symbols, shared_mask, offsets, self._allowed), hot_segments
        )
        self._reach = (
            int((lengths + self._allowed)[hot_segments.owners].max(initial=0)) + 1
        )

        # Distance to the next segment. An item's last segment acts as its own successor (gap 0), and so does a hot
        # segment after which many items diverge.
        is_branching = (
            is_hot
            & (prefix_counts[prefix_ids] > HOT_PIECES)
            & np.roll(shared_chars < prefix_lens, -1)
        )
        gaps = np.maximum(np.diff(self._skips, append=0), 0) * ~is_branching
        self._shift = np.uint64(64 - (64 * len(starts)).bit_length())
        self._gates = {
            prefix_len: self._gate(
                symbols, starts, gaps, prefix_len, prefix_lens == prefix_len
            )
            for prefix_len in np.unique(prefix_lens).tolist()
        }
        key_seeds = (
            self._piece_openings + _segment_salts(np.arange(len(starts))) * is_hot
        )
        self._tables = {
            size: self._table(symbols, starts, key_seeds, size)
            for size in np.unique(self._sizes).tolist()
        }

    def find(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the lowest edit distance found for each (text index, item index) pair within the edit threshold."""
        matches: dict[tuple[int, int], int] = {}
        exact_matches: set[tuple[int, int]] = set()
        for text_idx, item_idx, region in self._candidates(
            codes, offsets, exact_matches
        ):
            edits = _min_edit_distance(self._items[item_idx], region)
            if edits <= matches.get((text_idx, item_idx), self._allowed[item_idx]):
                matches[text_idx, item_idx] = edits
            if not edits:
                exact_matches.add((text_idx, item_idx))
        return matches

    def collisions(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the candidate (text index, item index) pairs that :meth:`find` would verify."""
        return {
            (text_idx, item_idx)
            for text_idx, item_idx, _ in self._candidates(codes, offsets)
        }

    def _gate(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        gaps: np.ndarray,
        prefix_len: int,
        own: np.ndarray,
    ) -> _PrefixFilter:
        def build_signatures(mask: np.ndarray) -> np.ndarray:
            halves = [
                pack_symbols(symbols, (starts + gaps)[mask] + offset, prefix_len // 2)
                for offset in (0, prefix_len // 2)
            ]
            return np.unique(
                [self._piece_openings[mask], gaps[mask].astype(np.uint64), *halves],
                axis=1,
            )

        prefix_bitmap = np.zeros(1 << (64 - int(self._shift)), bool)
        is_regular = own & ~self._is_crowded
        prefix_bitmap[self._piece_openings[own] >> self._shift] = True
        by_size = {
            size: build_signatures(is_regular & (self._sizes == size))
            for size in np.unique(self._sizes[is_regular]).tolist()
        }
        return _PrefixFilter(
            prefix_bitmap, by_size, build_signatures(own & self._is_crowded)
        )

    def _table(
        self, symbols: np.ndarray, starts: np.ndarray, key_seeds: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted hash keys of all segments with this window size, and the segment index of each key."""
        segments = np.flatnonzero(self._sizes == size).astype(np.int32)
        keys = np.vstack(
            [
                self._keys(symbols, starts[batch], key_seeds[batch], size)
                for batch in _steps(segments)
            ]
        )
        order = np.argsort(keys, axis=None)
        return keys.ravel()[order], segments[order // keys.shape[1]]

    def _candidates(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        skip_pairs: Container[tuple[int, int]] = (),
    ) -> Iterator[tuple[int, int, str]]:
        """Yield the text index, item index and text region of each collision that passes the n-gram count filter.

        A region includes one extra character on each side, padded with a space at the ends of the text.
        """
        for text_idx, item_idx, start in self._colliding(
            codes.astype(np.uint8), offsets
        ):
            if (text_idx, item_idx) in skip_pairs:
                continue
            pattern = self._items[item_idx]
            max_edits = int(self._allowed[item_idx])
            text_codes = codes[offsets[text_idx] : offsets[text_idx + 1]]
            region_start = start - int(offsets[text_idx]) - max_edits - 1
            region_end = region_start + len(pattern) + 3 * max_edits + 2
            region = (
                " " * (region_start < 0)
                + _decode_code_points(text_codes[max(region_start, 0) : region_end])
                + " " * (region_end > len(text_codes))
            )
            if fewest_edits(pattern, region) <= max_edits:
                yield text_idx, item_idx, region

    def _colliding(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and estimated item start, rounded down so nearby hits are verified once."""
        for size, windows, key_seeds in self._windows(symbols, offsets):
            table_keys, table_segments = self._tables[size]
            for starts, batch_seeds in zip(_steps(windows), _steps(key_seeds)):
                query_keys = self._keys(symbols, starts, batch_seeds, size)
                table_indices, query_indices = _find_matching_indices(
                    table_keys, query_keys.ravel()
                )
                pairs = np.unique(
                    starts[query_indices // query_keys.shape[1]] * len(self._owners)
                    + table_segments[table_indices]
                )
                positions, segments = np.divmod(pairs, len(self._owners))
                item_indices = self._owners[segments]
                estimated_starts = positions - self._skips[segments]
                text_indices = np.searchsorted(offsets, positions, "right") - 1
                rounded_starts = estimated_starts - estimated_starts % (
                    self._allowed[item_indices] + 1
                )
                yield from dict.fromkeys(
                    zip(
                        text_indices.tolist(),
                        item_indices.tolist(),
                        rounded_starts.tolist(),
                    )
                )

    def _windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the size, start positions and key seeds of the windows that pass the prefilters."""
        hot_hits, hot_hashes = [], []
        for prefix_len, prefix_filter in self._gates.items():
            prefix_hashes = self._openings(symbols, prefix_len)
            candidates = np.flatnonzero(
                prefix_filter.may_open.take(
                    (prefix_hashes >> self._shift).view(np.int64)
                )
            )
            candidates = candidates[np.argsort(prefix_hashes[candidates])]
            sorted_hashes = prefix_hashes[candidates]
            for size, signatures in prefix_filter.leads.items():
                starts = _filter_candidate_positions(
                    symbols, candidates, sorted_hashes, signatures, prefix_len // 2
                )
                yield size, starts, prefix_hashes[starts]
            hot_hits.append(
                _filter_candidate_positions(
                    symbols,
                    candidates,
                    sorted_hashes,
                    prefix_filter.crowded_leads,
                    prefix_len // 2,
                )
            )
            hot_hashes.append(prefix_hashes[hot_hits[-1]])
        if any(map(len, hot_hits)):
            pairs = self._crowded_pairs(
                symbols, offsets, np.concatenate(hot_hits), np.concatenate(hot_hashes)
            )
            for starts, segments in _coalesce_batches(pairs):
                for size in np.unique(self._sizes[segments]).tolist():
                    size_mask = self._sizes[segments] == size
                    yield size, starts[size_mask], self._piece_openings[
                        segments[size_mask]
                    ] + _segment_salts(segments[size_mask])

    def _crowded_pairs(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        hits: np.ndarray,
        prefix_hashes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield (hit position, hot segment) columns where the prefixes are equal and the segment's item may match."""
        unique_hashes, prefix_ids = np.unique(prefix_hashes, return_inverse=True)
        hit_keys = np.sort(prefix_ids * POSITION_SPAN + hits)
        segments = np.flatnonzero(self._is_crowded)
        segments = segments[np.isin(self._piece_openings[segments], unique_hashes)]
        base_keys = (
            np.searchsorted(unique_hashes, self._piece_openings[segments])
            * POSITION_SPAN
            + self._skips[segments]
        )
        item_offsets = np.searchsorted(
            self._owners[segments], np.arange(len(self._items) + 1)
        )
        is_distinct = np.isin(
            hits, deduplicate_hits(symbols, offsets, np.unique(hits), self._reach)
        )
        for candidate_filter in self._screens:
            for item_indices, min_starts, max_starts in candidate_filter.start_ranges(
                symbols, hits[is_distinct], prefix_hashes[is_distinct]
            ):
                counts = item_offsets[item_indices + 1] - item_offsets[item_indices]
                probes = ranges_to_indices(item_offsets[item_indices], counts)
                starts = np.searchsorted(
                    hit_keys, base_keys[probes] + np.repeat(min_starts, counts)
                )
                hit_counts = (
                    np.searchsorted(
                        hit_keys,
                        base_keys[probes] + np.repeat(max_starts, counts),
                        "right",
                    )
                    - starts
                )
                yield np.stack(
                    [
                        hit_keys[ranges_to_indices(starts, hit_counts)] % POSITION_SPAN,
                        np.repeat(segments[probes], hit_counts),
                    ]
                )

    def _openings(self, symbols: np.ndarray, prefix_len: int) -> np.ndarray:
        """Hash the ``prefix_len`` symbols starting at every position, using two overlapping machine words."""
        width = min(8, 1 << prefix_len.bit_length() - 1)
        padded = np.append(symbols, np.zeros(prefix_len, np.uint8))
        head, tail = (
            np.ndarray(len(symbols), f"<u{width}", padded, offset, (1,)).astype(
                np.uint64
            )
            for offset in (0, prefix_len - width)
        )
        multipliers = np.random.default_rng(self._seed).integers(
            2**64, size=2, dtype=np.uint64
        ) | np.uint64(1)
        head *= multipliers[0]
        head ^= tail
        head *= multipliers[1]
        return head

    def _keys(
        self, symbols: np.ndarray, starts: np.ndarray, key_seeds: np.ndarray, size: int
    ) -> np.ndarray:
        """Embed all windows in lockstep and return a row of hash keys for each. A symbol takes two steps on average."""
        rng = np.random.default_rng([self._seed, size])
        multipliers, increments = rng.integers(
            2**16, size=(2, 2 * size, self._walks, 1), dtype=np.uint16
        )
        sampled_steps = rng.integers(
            2 * size, size=(TABLES_PER_EMBEDDING, SYMBOLS_PER_TABLE)
        )
        weights = rng.integers(
            2**64, size=(*sampled_steps.shape, self._walks, 1), dtype=np.uint64
        )
        slots_by_step: dict[int, list[tuple[int, int]]] = {}
        for slot, step in np.ndenumerate(sampled_steps):
            slots_by_step.setdefault(int(step), []).append(slot)

        keys = np.tile(key_seeds, (TABLES_PER_EMBEDDING, self._walks, 1))
        positions = np.tile(starts, (self._walks, 1))
        for step in range(max(slots_by_step) + 1):
            emitted = symbols.take(positions, mode="clip")
            for table, sample in slots_by_step.get(step, ()):
                keys[table] += weights[table, sample] * np.where(
                    positions < starts + size, emitted, np.uint8(0)
                )
            positions += (emitted * multipliers[step] + increments[step]) >> 15
        return keys.reshape(-1, len(starts)).T


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, without normalization, and each text's offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        list(map(len, texts))
    )


def _min_edit_distance(item: str, region: str) -> int:
    """Return the item's minimum edit distance within a region. Short items must align with word boundaries."""
    if len(item) < SHORT_ITEM_CHARS:
        return boundary_edit_distance(item, region, find_word_boundaries(region))
    return substring_edit_distance(item, region[1:-1])


def _filter_candidate_positions(
    symbols: np.ndarray,
    places: np.ndarray,
    prefix_hashes: np.ndarray,
    signatures: np.ndarray,
    half_len: int,
) -> np.ndarray:
    """Return the positions that match a signature's prefix and may be followed by its next segment.

    ``places`` must be sorted by prefix hash. A single edit leaves at least one half of the next segment intact.
    """
    window_indices, signature_indices = _find_matching_indices(
        prefix_hashes, signatures[0]
    )
    _, gaps, first_halves, second_halves = signatures[:, signature_indices]
    next_starts = places[window_indices] + gaps.astype(np.int64)
    half_matches = pack_symbols(symbols, next_starts, half_len) == first_halves
    for shift in (-1, 0, 1):
        half_matches |= (
            pack_symbols(symbols, next_starts + half_len + shift, half_len)
            == second_halves
        )
    return np.unique(places[window_indices[half_matches]])


def _segment_salts(segments: np.ndarray) -> np.ndarray:
    return (segments.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _coalesce_batches(
    parts: Iterator[np.ndarray], size: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Concatenate arrays column-wise into larger batches, since embedding few windows costs about as much as many."""
    buffer, num_columns = [], 0
    for part in parts:
        buffer = [*buffer, part]
        num_columns = num_columns + part.shape[1]
        if num_columns >= size:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if num_columns:
        yield np.hstack(buffer)


def _find_matching_indices(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays of every pair of equal values. The first array must be sorted."""
    lower_bounds = np.searchsorted(sorted_values, wanted)
    hits = np.flatnonzero(lower_bounds < len(sorted_values))
    hits = hits[sorted_values[lower_bounds[hits]] == wanted[hits]]
    counts = np.searchsorted(sorted_values, wanted[hits], "right") - lower_bounds[hits]
    return ranges_to_indices(lower_bounds[hits], counts), np.repeat(hits, counts)


def _steps(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        windows[start : start + WINDOWS_PER_STEP]
        for start in range(0, len(windows), WINDOWS_PER_STEP)
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")
