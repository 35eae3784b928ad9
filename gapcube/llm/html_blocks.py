"""Split possibly malformed HTML into leaf text blocks, each with its path of ancestor elements.

Block-level elements and double line breaks end a line. Each line is one block, except that every inline control, advert
or hidden element becomes a separate block with its own path, so it can be dropped without breaking the sentence.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import attrgetter

from gapcube.llm.html_roles import ROLES, is_anchor, infer_roles

# Elements that end a text block. All others are inline, except custom elements whose name implies a layout role.
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul"
).split()

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_CONTROL_TAGS = {"a", "button", "label"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {*_HEADING_TAGS, "p", "li", "dd", "dt", "pre", "figcaption"}

# Symbols that site generators add to headings as permalinks.
_PERMALINK_SYMBOLS = {"¶", "#", "🔗", "\u200b"}

_INLINE_BOILERPLATE_MASK = (
    ROLES["advert"] | ROLES["share"] | ROLES["control"] | ROLES["hidden"]
)
_LAYOUT_ROLES_MASK = ~(ROLES["content"] | ROLES["meta"])

# End tag patterns for raw text elements, whose content is never rendered and which only their own end tag closes.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "script style title noscript noembed noframes textarea iframe".split()
}

# Elements containing markup that is not rendered as text. Closing any ancestor also closes them.
_NON_RENDERED_TAGS = {
    "select",
    "datalist",
    "template",
    "svg",
    "object",
    "canvas",
    "video",
    "audio",
}
_NON_RENDERED_END_TAG = re.compile(
    rf"</({'|'.join(_NON_RENDERED_TAGS)})(?![^\s/>])", re.IGNORECASE
)

# Void elements have no content, so they are never pushed onto the open tag stack.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, matching browser behaviour.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)

# A numeric reference can exceed Python's int conversion limit. Its first eight significant digits decode identically.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An element with both role masks from :func:`infer_roles`. Inline elements share their ``host`` block's depth."""

    tag: str
    attributes: str
    parent: "Element | None"
    depth: int
    firm_roles: int = 0
    named_roles: int = 0
    host: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A leaf text block. ``fork`` is the depth of the lowest common ancestor of its line and the previous line.

    If the line contains other blocks, ``pieces`` holds this block's text fragments with their sequence numbers.
    """

    text: str
    element: Element
    link_share: float
    fork: int
    line: int
    pieces: list[tuple[int, str]] | None


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's non-empty leaf blocks and the elements on their paths, both in document order.

    Runs in linear time. Character references are decoded, and whitespace runs in a block collapse to a single space.
    """
    builder = _PageBuilder()
    tag_stack = _OpenTagStack()
    last_end_offsets = {
        end_match[1].lower(): end_match.start()
        for end_match in _NON_RENDERED_END_TAG.finditer(html)
    }
    position = 0
    while markup := _MARKUP.search(html, position):
        start, end = markup.span()
        if start > position and not tag_stack.unshown:
            builder.add_text(html[position:start])
        position = end
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag_stack.unshown and not is_end_tag and tag in _BLOCK_TAG_SET:
            # A block tag closes an unclosed <svg>, and any unclosed non-rendered element whose parent it closes.
            for non_rendered_tag in (
                _NON_RENDERED_TAGS
                if builder.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",))
                else ["svg"]
            ):
                while (
                    tag_stack.is_open(non_rendered_tag)
                    and last_end_offsets.get(non_rendered_tag, -1) < start
                ):
                    tag_stack.close(non_rendered_tag)
        previous_level = tag_stack.level
        if is_end_tag:
            tag_stack.close(tag)
        elif (
            tag in _RAW_TEXT_END_PATTERNS
            and not _is_self_closing(attributes)
            and not (tag == "title" and tag_stack.is_open("svg"))
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
        elif (
            tag in _BLOCK_TAG_SET
            or tag
            and tag not in _VOID_TAGS
            and not _is_self_closing(attributes)
        ):
            tag_stack.open(tag)
        if tag_stack.unshown:
            continue
        if is_end_tag:
            builder.close(tag, tag_stack.level)
        elif tag_stack.level > previous_level or tag in _BLOCK_TAG_SET:
            builder.open(tag, attributes, tag_stack.level)
        elif tag == "br":
            builder.add_break()
        elif tag == "hr":
            builder.end_line()
    if not tag_stack.unshown:
        builder.add_text(html[position:])
    builder.end_line()
    return builder.blocks, builder.elements


def lines_of(blocks: Iterable[Block]) -> list[str]:
    """Reassemble a subset of a page's blocks into lines, keeping text fragments in their original order."""
    blocks_by_line = (
        list(line_blocks) for _, line_blocks in groupby(blocks, attrgetter("line"))
    )
    return [
        (
            line_blocks[0].text
            if len(line_blocks) == 1
            else _joined(
                sorted(piece for block in line_blocks for piece in block.pieces)
            )
        )
        for line_blocks in blocks_by_line
    ]


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash, excluding one that ends an unquoted value like ``href=/news/``."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.split()[-1]
    )


def _joined(pieces: Iterable[tuple[int, str]]) -> str:
    return " ".join("".join([text for _, text in pieces]).split())


class _OpenTagStack:
    """Stack of all open tags, including inline ones. ``unshown`` counts the open non-rendered elements."""

    def __init__(self) -> None:
        self.unshown = 0
        self._tags: list[str] = []
        self._open: Counter[str] = Counter()

    @property
    def level(self) -> int:
        return len(self._tags)

    def is_open(self, tag: str) -> bool:
        return self._open[tag] > 0

    def open(self, tag: str) -> None:
        tag = "h1" if tag in _HEADING_TAGS else tag
        self._tags.append(tag)
        self._open[tag] += 1
        self.unshown += tag in _NON_RENDERED_TAGS

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. All heading tags match each other."""
        tag = "h1" if tag in _HEADING_TAGS else tag
        while self._open[tag]:
            closed_tag = self._tags.pop()
            self._open[closed_tag] -= 1
            self.unshown -= closed_tag in _NON_RENDERED_TAGS
            if closed_tag == tag:
                break


class _PageBuilder:
    """Accumulates leaf blocks and tracks the open elements on their paths. A ``level`` counts all open elements."""

    def __init__(self) -> None:
        self.current = Element("html", "", None, 0)
        self.elements, self.blocks = [self.current], []
        self._open: Counter[str] = Counter()
        self._inline_levels: list[int] = []
        self._pieces: dict[Element, list[tuple[int, str]]] = {}
        self._link_chars: dict[Element, int] = {}
        self._link_depth: int | None = None
        self._after_break = False
        self._pieces_read = self._fork = 0

    @property
    def block(self) -> Element:
        return self.current.host or self.current

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#0\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if (
            self._link_depth is not None
            and self.block.tag in _HEADING_TAGS
            and text.strip() in _PERMALINK_SYMBOLS
        ):
            return
        self._add(self.current, text)
        if self.current.host and text != text.strip():
            self._add(self.block, " ")
        if self._link_depth is not None:
            self._link_chars[self.current] = self._link_chars.get(
                self.current, 0
            ) + len(text.strip())
        self._after_break = self._after_break and text.isspace()

    def add_break(self) -> None:
        if self._after_break:
            self.end_line()
        else:
            self._add(self.current, " ")
        self._after_break = True

    def end_line(self) -> None:
        line = len(self.blocks)
        is_mixed = len(self._pieces) > 1
        for element, pieces in self._pieces.items():
            if text := _joined(pieces):
                link_density = min(self._link_chars.get(element, 0) / len(text), 1.0)
                self.blocks.append(
                    Block(
                        text,
                        element,
                        link_density,
                        self._fork,
                        line,
                        pieces if is_mixed else None,
                    )
                )
        if len(self.blocks) > line:
            self._fork = self.current.depth
            if self.block.tag in _HEADING_TAGS:
                self._forget_anchors(self.blocks[line].text)
        self._pieces, self._link_chars = {}, {}

    def open(self, tag: str, attributes: str, level: int) -> None:
        firm_roles, named_roles = infer_roles(
            tag,
            attributes,
            by_id=tag in _BLOCK_TAG_SET or self.block.tag not in _HEADING_TAGS,
        )
        if (
            tag in _BLOCK_TAG_SET
            or "-" in tag
            and named_roles & _LAYOUT_ROLES_MASK
            and self.block.tag not in _PROSE_TAGS
        ):
            self.end_line()
            while self.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(
                Element(
                    tag,
                    attributes,
                    self.current,
                    self.current.depth + 1,
                    firm_roles,
                    named_roles,
                )
            )
            self._open[tag] += 1
        elif (firm_roles | named_roles) & _INLINE_BOILERPLATE_MASK:
            self._push(
                Element(
                    tag,
                    attributes,
                    self.current,
                    self.current.depth,
                    firm_roles,
                    named_roles,
                    self.block,
                )
            )
            self._inline_levels.append(level)
        if tag in _CONTROL_TAGS:
            self._link_depth = self.current.depth

    def close(self, tag: str, level: int) -> None:
        """Close the innermost matching element and its open descendants. Unmatched end tags are ignored."""
        if tag in _HEADING_TAGS and self.block.tag in _HEADING_TAGS:
            tag = self.block.tag
        if tag in _BLOCK_TAG_SET or self._open[tag]:
            self.end_line()
        elif tag in _CONTROL_TAGS:
            self._link_depth = None
        remaining_open = self._open[tag] - 1
        while self._open[tag] > max(remaining_open, 0):
            self._pop()
        while self.current.host and self._inline_levels[-1] > level:
            self._pop()

    def _forget_anchors(self, heading: str) -> None:
        """Ignore ids that are slugs of the heading text, as they imply no role for the heading or its section."""
        for element in (self.block, self.block.parent):
            if element.named_roles and is_anchor(element.attributes, heading):
                element.named_roles = infer_roles(
                    element.tag, element.attributes, by_id=False
                )[1]

    def _add(self, element: Element, text: str) -> None:
        self._pieces_read += 1
        self._pieces.setdefault(element, []).append((self._pieces_read, text))

    def _push(self, element: Element) -> None:
        self.current = element
        self.elements.append(element)

    def _pop(self) -> None:
        if self.current.host:
            self._inline_levels.pop()
        else:
            self._open[self.current.tag] -= 1
            if self._link_depth == self.current.depth:
                self._link_depth = None
        self.current = self.current.parent
        self._fork = min(self._fork, self.current.depth)
