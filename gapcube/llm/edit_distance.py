"""Approximate substring matching by edit distance, using Myers' bit-parallel algorithm (1999).

``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal delta bit vectors, and ``d0`` marks
zero diagonal deltas.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from gapcube.llm.batches import ranges_to_indices

NGRAM_CHARS = 4

# Each matcher pattern fits in a machine word. Symbols are bucketed into classes; collisions can only lower a distance.
WORD_CHARS, SYMBOL_CLASSES = 64, 32


class MultiPatternMatcher:
    """Vectorised matcher that runs many short patterns, given as ranges of a symbol array, over the same texts."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        # A pattern occupies the high bits of its word. The low bits match any symbol, so they never cost an edit.
        self._lengths = lengths
        self._own_bits = ~np.uint64(0) << (WORD_CHARS - lengths).astype(np.uint64)
        self._equal = np.tile(~self._own_bits, (SYMBOL_CLASSES, 1))
        indices = symbols[
            ranges_to_indices(starts, lengths)
        ] % SYMBOL_CLASSES, np.repeat(np.arange(len(starts)), lengths)
        np.bitwise_or.at(
            self._equal,
            indices,
            np.uint64(1)
            << ranges_to_indices(WORD_CHARS - lengths, lengths).astype(np.uint64),
        )

    def fewest_edits(self, texts: np.ndarray) -> np.ndarray:
        """Return a close lower bound on :func:`substring_edit_distance` for each row of symbols and each pattern."""
        vp, distances = (
            np.tile(initial, (len(texts), 1))
            for initial in (self._own_bits, self._lengths.astype(np.uint64))
        )
        vn = np.zeros_like(vp)
        min_distances = distances.copy()
        for symbol_classes in texts.T % SYMBOL_CLASSES:
            eq = self._equal[symbol_classes]
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            distances += (hp >> WORD_CHARS - 1) - (hn >> WORD_CHARS - 1)
            np.minimum(min_distances, distances, out=min_distances)
            hp <<= 1
            vp, vn = hn << 1 | ~(d0 | hp), hp & d0
        return min_distances.astype(np.int64)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    return (
        0
        if pattern in text
        else min(_iter_edit_distances(pattern, text, anchored=False))
    )


def boundary_edit_distance(pattern: str, text: str, boundaries: Sequence[int]) -> int:
    """Like :func:`substring_edit_distance`, but substrings must start and end at the ascending ``boundaries``."""
    min_distance = len(pattern)
    for index, start in enumerate(boundaries):
        distances = list(
            _iter_edit_distances(pattern, text[start : boundaries[-1]], anchored=True)
        )
        min_distance = min(
            min_distance, *(distances[end - start] for end in boundaries[index:])
        )
    return min_distance


def fewest_edits(pattern: str, text: str) -> int:
    """Return a cheap lower bound on :func:`substring_edit_distance`.

    Each non-overlapping n-gram of the pattern that is missing from the text requires at least one edit.
    """
    return sum(
        [
            pattern[start : start + NGRAM_CHARS] not in text
            for start in range(0, len(pattern), NGRAM_CHARS)
        ]
    )


def _iter_edit_distances(pattern: str, text: str, anchored: bool) -> Iterator[int]:
    """Yield the pattern's distance to each text prefix if ``anchored``, otherwise to that prefix's closest suffix."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    yield distance
    for character in text:
        eq = char_masks.get(character, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | full_mask & ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        yield distance
        hp = hp << 1 | anchored
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
