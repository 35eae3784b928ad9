"""Feature vectors for leaf blocks: tag path, shape and position in the page, and hashed word frequencies."""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapcube.llm.html_blocks import BLOCK_TAGS, Block, Element, split_blocks
from gapcube.llm.html_roles import ROLES, WIDGET, is_topic_heading

WORD_BUCKETS = 96

_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_CONTENT = ROLES["content"]

# A path encodes the block's tag, its ancestors' tags, all their roles, and the roles of the nearest element with any.
_PATH_BITS = 2 * len(BLOCK_TAGS) + 2 * len(ROLES)
_PATH_BYTES = math.ceil(_PATH_BITS / 8)
_NUM_SHAPE_FEATURES = 27
NUM_FEATURES = _PATH_BITS + _NUM_SHAPE_FEATURES + WORD_BUCKETS


def featurize_pages(pages: Sequence[str]) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Return each page's leaf blocks and its feature matrix, with one row per block."""
    page_blocks, paths, shapes = [], [], []
    for html in pages:
        blocks, elements = split_blocks(html)
        element_features = _ElementFeatures(blocks, elements)
        page_blocks.append(blocks)
        paths.extend(element_features.path(block.element) for block in blocks)
        shapes.extend(element_features.shapes(blocks))
    packed_paths = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, _PATH_BYTES)
    feature_groups = [
        np.unpackbits(packed_paths, axis=1, count=_PATH_BITS, bitorder="little"),
        np.array(shapes, np.float32).reshape(-1, _NUM_SHAPE_FEATURES),
        hash_word_frequencies([block.text for page in page_blocks for block in page]),
    ]
    return (
        page_blocks,
        np.split(
            np.hstack(feature_groups, dtype=np.float32),
            np.cumsum(list(map(len, page_blocks))),
        )[:-1],
    )


def hash_word_frequencies(texts: Sequence[str]) -> np.ndarray:
    """Return each text's word frequencies per hash bucket. Whole words are hashed, ignoring case."""
    words = pc.split_pattern(pc.utf8_lower(pa.array(texts, pa.large_string())), " ")
    encoded = words.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(words).to_numpy()
    word_hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.cast(pa.large_binary()).to_numpy(False)),
        np.int64,
    )
    flat_indices = (
        text_indices * WORD_BUCKETS
        + word_hashes[encoded.indices.to_numpy()] % WORD_BUCKETS
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / (counts.sum(axis=1, keepdims=True) + 2)


class _ElementFeatures:
    """Per-element features for one page: tags and roles inherited from ancestors, and prose character counts."""

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]):
        # Prose is non-link text. It is counted both for an element's whole subtree and for its direct children.
        self._chars, self._prose, self._child_prose = (
            dict.fromkeys([None, *elements], 0.0) for _ in range(3)
        )
        for block in blocks:
            prose_chars = len(block.text) * (1 - block.link_share)
            self._chars[block.element] += len(block.text)
            self._prose[block.element] += prose_chars
            self._child_prose[block.element.parent] += prose_chars
        for element in reversed(elements):
            self._chars[element.parent] += self._chars[element]
            self._prose[element.parent] += self._prose[element]
        self._twins = Counter(
            (element.parent, element.tag, element.attributes) for element in elements
        )
        headlines = {
            block.element
            for block in blocks
            if block.element.tag == "h1" and is_topic_heading(block.text)
        }
        has_widget_layout = any(
            element.named_roles & WIDGET for element in _with_ancestors(headlines)
        )
        self._inherited, main_containers = {None: (0, 0, 0)}, self._frames(headlines)
        # Descendants of boilerplate stay boilerplate even if named as content.
        # Headers are exempt because an article may have its own.
        self._set_aside: set[Element] = set()
        for element in elements:
            tags, roles, nearest_roles = self._inherited[element.parent]
            named_roles = element.named_roles & (
                _CONTENT if element in main_containers else -1
            )
            if named_roles & WIDGET:
                named_roles = named_roles ^ WIDGET | (
                    0 if has_widget_layout else ROLES["sidebar"]
                )
            own_roles = (element.firm_roles | named_roles) * (element.tag != "body")
            self._inherited[element] = (
                tags | _TAG_BITS.get(element.tag, 0),
                roles | own_roles,
                own_roles or nearest_roles,
            )
            is_boilerplate = (
                own_roles & ~ROLES["header"]
                and not own_roles & _CONTENT
                and element not in main_containers
            )
            if is_boilerplate or element.parent in self._set_aside:
                self._set_aside.add(element)
        self._kinds = _kinds(elements)
        self._kind_prose = Counter()
        for block in blocks:
            self._kind_prose[self._kinds[block.element]] += len(block.text) * (
                1 - block.link_share
            )

    def _frames(self, headlines: set[Element]) -> set[Element]:
        """Return the main content containers, which are not treated as boilerplate regardless of their names.

        These contain both a headline and the page's largest run of prose, or are an article around the only headline.
        A column named after its sidebar also qualifies if a content element inside it holds most of the page's prose.
        """
        headline_ancestors = _with_ancestors(headlines)
        top_candidate = max(self._child_prose, key=self._child_prose.get)
        articles = {
            element
            for element in headline_ancestors
            if element.firm_roles == _CONTENT and len(headlines) == 1
        }
        candidate_ancestors = _with_ancestors([top_candidate])
        is_article_body = (
            top_candidate
            and top_candidate.named_roles == _CONTENT
            and 2 * self._child_prose[top_candidate] > self._prose[None]
        )
        columns = {
            element
            for element in candidate_ancestors
            if is_article_body and element.named_roles == ROLES["sidebar"]
        }
        return articles | columns | headline_ancestors & candidate_ancestors

    def path(self, element: Element) -> bytes:
        _, roles, nearest_roles = self._inherited[element]
        bits = (nearest_roles << len(ROLES) | roles) << len(
            BLOCK_TAGS
        ) | self._inherited[element.parent][0]
        return (bits << len(BLOCK_TAGS) | _TAG_BITS.get(element.tag, 0)).to_bytes(
            _PATH_BYTES, "little"
        )

    def shapes(self, blocks: Sequence[Block]) -> list[tuple[float, ...]]:
        total_prose = self._prose[None] + 1
        max_child_prose = max(self._child_prose.values()) + 1
        max_kind_prose = max(self._kind_prose.values(), default=0) + 1
        has_content_role = any(
            self._inherited[block.element][2] == _CONTENT for block in blocks
        )
        # LCA is the lowest common ancestor; Block.fork is its depth for a line and the previous line.
        lca_depths = [*{block.line: block.fork for block in blocks}.items(), (None, 0)]
        next_lca_depths = {
            line: lca_depth for (line, _), (_, lca_depth) in pairwise(lca_depths)
        }
        rows = []
        previous_depth = 0
        headline_lca_depth = None
        for index, block in enumerate(blocks):
            element = block.element.host or block.element
            text = block.text
            next_lca_depth = next_lca_depths[block.line]
            parent = element.parent or element
            depth = element.depth
            if element.tag == "h1":
                headline_lca_depth = depth
            elif headline_lca_depth is not None:
                headline_lca_depth = min(headline_lca_depth, block.fork)
            rows.append(
                (
                    math.log(min(len(text), 2000)) / 4 - 1,
                    block.link_share,
                    block.link_share > 0.9,
                    text[-1] in ".!?。",
                    "©" in text,
                    index / len(blocks),
                    bool(element.attributes),
                    self._child_prose[element.parent] / max_child_prose,
                    self._prose[parent] / total_prose,
                    self._prose[parent.parent] / total_prose,
                    1 / self._twins[element.parent, element.tag, element.attributes],
                    1 / self._twins[parent.parent, parent.tag, parent.attributes],
                    0.5 ** (previous_depth - block.fork),
                    0.5 ** (depth - block.fork),
                    0.5 ** (depth - next_lca_depth),
                    max(depth, previous_depth) - block.fork <= 1,
                    depth - next_lca_depth <= 1,
                    headline_lca_depth is not None,
                    (
                        0
                        if headline_lca_depth is None
                        else 0.6 ** max(depth - headline_lca_depth - 1, 0)
                    ),
                    parent.tag in ("body", "html"),
                    has_content_role,
                    element is not block.element,
                    self._prose[parent] / self._chars[parent],
                    self._kind_prose[self._kinds[block.element]] / max_kind_prose,
                    self._chars[parent] == self._chars[element],
                    block.pieces is None,
                    block.element in self._set_aside,
                )
            )
            previous_depth = depth
        return rows


def _kinds(elements: Sequence[Element]) -> dict[Element | None, int]:
    """Assign a shared id to elements whose paths have the same tags and attributes, e.g. paragraphs wrapped alike."""
    path_ids, ids_by_signature = {None: -1}, {}
    for element in elements:
        path_ids[element] = ids_by_signature.setdefault(
            (path_ids[element.parent], element.tag, element.attributes),
            len(ids_by_signature),
        )
    return path_ids


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
