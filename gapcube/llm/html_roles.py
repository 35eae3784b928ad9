"""Infer an HTML element's page role from its tag and attributes."""

import re
from functools import reduce
from operator import or_

# Keywords commonly used for each page role in an element's tag, class, id and role attribute.
ROLE_WORDS = {
    "content": "article main content post entry hentry story prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead banner logo brand",
    "footer": "footer foot copyright contentinfo legal colophon",
    "sidebar": "aside sidebar side widget rail complementary related recommended popular trending teaser",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay disclaimer",
    "advert": "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion reviews",
    "meta": "tags byline meta author",
    "share": "share sharing social",
}

# Bit flag for each role. The last two come from the element's type or visibility rather than from role keywords.
ROLES = {name: 1 << bit for bit, name in enumerate([*ROLE_WORDS, "control", "hidden"])}

# A widget counts as sidebar unless the whole page is built from widgets, which only the page structure can determine.
WIDGET = 1 << len(ROLES)

_KEYWORD_BITS = {
    word: ROLES[role] for role, words in ROLE_WORDS.items() for word in words.split()
} | {"widget": WIDGET}
_TAG_BITS = _KEYWORD_BITS | {"button": ROLES["control"], "label": ROLES["control"]}

# Affixes that mark a name as a modifier rather than a role. The first set applies to any element, as in has-sidebar.
# The other two apply only to content elements, where a CMS adds classes such as tag-social-media and comments-open.
_MODIFIER_PREFIXES = {"has", "with", "without", "no", "non", "not"}
_TAXONOMY_PREFIXES = {
    "tag",
    "category",
    "cat",
    "topic",
    "section",
    "author",
    "format",
    "status",
    "type",
    "is",
}
_STATE_SUFFIXES = {
    "open",
    "closed",
    "enabled",
    "disabled",
    "active",
    "on",
    "off",
    "free",
}

# A role keyword concatenated with a position prefix or container suffix, as in topnav and commentlist.
_COMPOUND_NAME = re.compile(
    rf"(?:top|bottom|left|right|site|page|main|sub|global)??({'|'.join(sorted(_KEYWORD_BITS, key=len, reverse=True))})"
    r"(?:area|bar|block|box|container|form|list|slot|unit|wrap|wrapper)?"
)

# These tags are section or table headings, so they are never the page header, even when named "header".
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6", "summary", "dt", "tr", "th"}

# A heading made up only of these words, such as "Related posts", introduces boilerplate. Any other is a topic heading.
_BOILERPLATE_HEADING_WORDS = {
    *(
        _KEYWORD_BITS.keys()
        - {"discussion", "cookies", "consent", "search", "promotion"}
    ),
    *"a about articles join leave links most news our posts reader readers stories the this to us user".split(),
}

_HIDDEN_CLASS_NAMES = {
    "hidden",
    "is-hidden",
    "d-none",
    "sr-only",
    "visually-hidden",
    "screen-reader-text",
}
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"(?:sm|md|lg|xl):(?:block|flex|grid|inline|table)|d-(?:sm|md|lg|xl)-(?!none)"
)
_ROLE_ATTRIBUTE_HINT = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS = re.compile(r"[^\W\d_]+")
_SEPARATOR = re.compile(r"[\W_]+")

# A digit followed by a letter, excluding dimensions such as 300x250.
_HASH_LIKE = re.compile(r"\d(?!x\d)[a-z]", re.IGNORECASE)

# Use a plain dict: an ``lru_cache`` function is pickled by reference, so it would not be shipped to executors.
_NAME_WORDS_CACHE: dict[str, tuple[str, ...]] = {}
_MAX_CACHED_NAMES = 4096


def infer_roles(tag: str, attributes: str, by_id: bool = True) -> tuple[int, int]:
    """Return two bitmasks: the roles set by the element's tag or visibility, and the roles inferred from its names."""
    explicit_roles = _TAG_BITS.get(tag, 0)
    names = [tag] * ("-" in tag)
    if _ROLE_ATTRIBUTE_HINT.search(attributes):
        attrs = _parse_attributes(attributes)
        names += " ".join(
            attrs.get(name, "")
            for name in ["class", "role", "itemprop"] + ["id"] * by_id
        ).split()
        has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        has_hidden_class = _HIDDEN_CLASS_NAMES.intersection(names) and not any(
            map(_RESPONSIVE_DISPLAY_CLASS.match, names)
        )
        if (
            has_hidden_attr
            or has_hidden_class
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            explicit_roles |= ROLES["hidden"]
    inferred_roles = (
        _infer_roles_from_names(names, explicit_roles == ROLES["content"])
        if names
        else 0
    )
    return explicit_roles, (
        inferred_roles & ~ROLES["header"] if tag in _SUBHEADING_TAGS else inferred_roles
    )


def is_anchor(attributes: str, heading: str) -> bool:
    """Return whether the element's id is just the anchor slug of a topic heading, as in ``id="side-effects"``."""
    id_words = _LETTERS.findall(_parse_attributes(attributes).get("id", "").lower())
    return "".join(id_words) == "".join(
        _LETTERS.findall(heading.lower())
    ) and is_topic_heading(heading)


def is_topic_heading(heading: str) -> bool:
    """Return whether the heading names a topic rather than a boilerplate section such as "Reader comments"."""
    return not _BOILERPLATE_HEADING_WORDS.issuperset(_LETTERS.findall(heading.lower()))


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _split_name_cached(name: str) -> tuple[str, ...]:
    if (words := _NAME_WORDS_CACHE.get(name)) is None:
        if len(_NAME_WORDS_CACHE) >= _MAX_CACHED_NAMES:
            _NAME_WORDS_CACHE.clear()
        words = _NAME_WORDS_CACHE[name] = _split_name(name)
    return words


def _split_name(name: str) -> tuple[str, ...]:
    """Split a name into words, dropping accidental short words in hashes such as ``css-1ad3xq`` or ``sc-kAdXeD``."""
    words = []
    for segment in _SEPARATOR.split(name):
        parts = _NAME_PART.findall(segment)
        is_generated = (
            _HASH_LIKE.search(segment)
            or len(parts) > 2
            and len(segment) <= 2 * len(parts)
        )
        words += [part.lower() for part in parts if len(part) > 3 or not is_generated]
    return tuple(
        compound[1] if (compound := _COMPOUND_NAME.fullmatch(word)) else word
        for word in words
    )


def _infer_roles_from_names(names: list[str], is_content: bool) -> int:
    masks = {
        parts: reduce(or_, (_KEYWORD_BITS.get(part, 0) for part in parts), 0)
        for parts in map(_split_name_cached, names)
    }
    is_content = is_content or ROLES["content"] in masks.values()

    def is_modifier(parts: tuple[str, ...]) -> bool:
        return (
            parts[0] in _MODIFIER_PREFIXES
            or is_content
            and (parts[0] in _TAXONOMY_PREFIXES or parts[-1] in _STATE_SUFFIXES)
        )

    return reduce(
        or_,
        (
            mask
            for parts, mask in masks.items()
            if len(parts) < 2 or not is_modifier(parts)
        ),
        0,
    )
