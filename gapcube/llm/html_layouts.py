"""Synthetic training pages for the block labeller: words from a crawl in random layouts with known main text.

Crawls rarely come with main text labels. The layouts range from semantic tags to anonymous containers, so the
labeller also learns to recognise an article by its structure and context.
Some articles have misleading class names or wrap each block in its own container, and some sentences contain adverts,
buttons or hidden text.
"""

import random
from collections.abc import Callable, Sequence
from html import escape
from string import ascii_lowercase

from gapcube.llm.html_roles import ROLE_WORDS

# Typical boilerplate phrases for each role.
BOILERPLATE_PHRASES = {
    "menu": (
        "Home",
        "About",
        "Contact",
        "News",
        "Next",
        "Previous",
        "Skip to content",
        "Menu",
    ),
    "header": ("Sign in", "Welcome", "Latest news and analysis"),
    "footer": (
        "© 2024 All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Copyright",
        "Powered by",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "You may also like",
        "Categories",
        "About us",
        "Read more",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
        "Accept",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save", "Special offer"),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Sign up",
        "Leave a reply",
    ),
    "comments": (
        "Comments",
        "Reply",
        "3 comments",
        "Posted by",
        "says:",
        "wrote:",
        "2 days ago",
    ),
    "meta": ("Tags:", "Filed under", "Posted in"),
    "share": ("Share this", "Follow us", "Print"),
    "hidden": ("Loading", "Close"),
}
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
THREAD_TAGS = [
    ("ol", "li"),
    ("dl", "dd"),
    ("section", "article"),
    ("div", "blockquote"),
    *[("div", "div")] * 3,
]
NEUTRAL_CLASS_NAMES = (
    "box col row wrap inner container block section panel item grid module".split()
)
MISLEADING_CLASS_NAMES = "has-{} tag-{} {}-open layout-{} {}-left theme-{}".split()


class SyntheticPage:
    """A randomly generated page, with its markup in ``html`` and its article's text blocks in ``main``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = rng = random.Random(seed)
        # Use random words on some pages so that no word becomes predictive just by being absent from the sample.
        random_words = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ]
        self._words = words if words and self._maybe(0.6) else random_words
        self._semantic = rng.choice([0, 0, 0.6, 1, 1])
        self._named = rng.choice([0, 0, 0.6, 1, 1])
        self._classed = rng.choice([0, 0.5, 1, 1])
        self._clutter = rng.choice([0.1, 0.4, 0.7])
        self._stock = rng.choice([0, 0.2, 0.6])
        self._structured = rng.choice([0, 0.15, 0.35])
        self._misleading = self._maybe(0.25)
        self._linked = rng.choice([0, 0, 0.1, 0.4])
        self._text_tag = rng.choice(["p"] * 5 + ["div"])
        self._text_attributes = self._neutral() if self._maybe(0.15) else ""
        self._anchored = rng.choice([0, 0, 0.5, 1])
        self._wrappers = [
            self._neutral() for _ in range(rng.choice([0] * 8 + [1, 1, 2]))
        ]
        self.main: list[str] = []
        self.html = f"<html><head><title>{self._line(3, 9)}</title></head><body>{self._body()}</body></html>"

    def _body(self) -> str:
        if self._maybe(0.08):
            content_builders = [
                self._article,
                self._section,
                self._paragraph,
                lambda: self._kept("span", 1, 30),
            ]
            return self._random.choice(content_builders)()
        top = self._some(self._header, self._menu, rate=0.75) + self._some(
            self._notice, self._advert, self._form
        )
        column = (
            self._some(self._menu, self._advert, rate=self._clutter / 3)
            + self._article()
        )
        column += self._some(
            self._meta, self._comments, self._teasers, self._form, self._advert
        )
        if self._maybe(0.4):
            column = self._box("content", column, "main")
        middle = (
            self._some(self._sidebar, rate=self._clutter / 2)
            + column
            + self._some(self._sidebar)
        )
        if self._maybe(0.4):
            middle = (
                f'<div class="layout with-sidebar">{middle}</div>'
                if self._maybe(0.1)
                else self._plain(middle)
            )
        bottom = self._some(
            self._comments, self._advert, self._hidden, rate=self._clutter / 3
        )
        page = (
            top
            + middle
            + bottom
            + self._some(self._footer, rate=0.85)
            + self._some(self._notice, rate=0.15)
        )
        return (
            f"<form>{page}</form>"
            if self._maybe(0.04)
            else self._plain(page) if self._maybe(0.3) else page
        )

    def _article(self) -> str:
        headline = ""
        if self._maybe(0.85):
            headline = self._kept(
                self._random.choice(["h1"] * 6 + ["h2", "div"]), 1, 14
            )
            headline += self._some(
                lambda: self._kept("p", 6, 30), self._figure, rate=0.15
            )
            headline = self._some(self._menu, rate=self._clutter / 4) + headline
            headline = (
                self._box("header", headline)
                if self._maybe(0.2)
                else self._wrapped(headline)
            )
        sections = [
            self._section() for _ in range(self._random.choice([1] * 6 + [2, 3, 4]))
        ]
        if len(sections) > 1 or self._maybe(0.3):
            tag = "section" if self._maybe(self._semantic) else "div"
            attributes = self._attributes("content")
            sections = [
                f"<{tag}{attributes}>{section}</{tag}>{self._interruption()}"
                for section in sections
            ]
        inner_html = (
            headline
            + self._some(self._meta, rate=self._clutter / 3)
            + "".join(sections)
        )
        trailing_builders = [
            self._meta,
            self._comments,
            self._teasers,
            self._form,
            self._footer,
        ]
        inner_html += self._some(*trailing_builders, rate=self._clutter / 4)
        if self._maybe(0.06):
            return f"<table><tr><td>{self._links()}<td>{inner_html}<td>{self._some(self._sidebar)}</table>"
        return (
            inner_html
            if self._maybe(0.06)
            else self._box(
                "content", inner_html, self._random.choice(["article", "main"])
            )
        )

    def _section(self) -> str:
        parts = []
        for _ in range(min(int(self._random.lognormvariate(1.2, 1)) + 1, 60)):
            parts += [
                self._some(self._subheading, rate=self._structured),
                self._paragraph(),
            ]
            parts += [
                self._some(
                    self._list, self._table, self._inset, rate=self._structured / 3
                ),
                self._interruption(),
            ]
            parts.append(self._some(self._subsection, rate=self._structured / 3))
        parts.append(self._some(self._panels, self._card, rate=self._structured / 2))
        return "".join(map(self._wrapped, filter(None, parts)))

    def _wrapped(self, inner_html: str) -> str:
        return (
            "".join(f"<div{attributes}>" for attributes in self._wrappers)
            + inner_html
            + "</div>" * len(self._wrappers)
        )

    def _subsection(self) -> str:
        heading = (
            self._box("header", self._subheading())
            if self._maybe(0.2)
            else self._subheading()
        )
        return f"<section{self._anchor()}>{heading}{self._several(self._paragraph, 1, 2)}</section>"

    def _panels(self) -> str:
        """Build repeated panels with one heading each, as in an FAQ or a live blog."""
        tag = "article" if self._maybe(self._semantic / 3) else "div"
        attributes = self._neutral()
        body_template = (
            f"<div{self._neutral()}>{{}}</div>" if self._maybe(0.6) else "{}"
        )

        def build_panel() -> str:
            return f"<{tag}{attributes}>{self._subheading()}{body_template.format(self._several(self._paragraph, 1, 2))}</{tag}>"

        return self._plain(self._several(build_panel, 2, 4))

    def _card(self) -> str:
        """Build a container of lists with headings, as in a recipe card."""
        return self._plain(
            self._several(lambda: self._subheading() + self._list(), 1, 2)
        )

    def _paragraph(self) -> str:
        lines = []
        for _ in range(self._random.choice([1] * 12 + [2, 4])):
            words = self._run(
                *self._random.choice([(1, 3), (4, 15), (10, 60), (10, 60), (30, 200)])
            )
            self.main.append(" ".join(words))
            fragments = list(map(escape, words))
            if len(words) < 16 and self._maybe(self._linked / 4):
                fragments = [f'<a href="/">{" ".join(fragments)}</a>']
            elif len(words) > 5 and self._maybe(0.2):
                start = self._random.randrange(len(words) - 3)
                fragments[start : start + 3] = [
                    f'<a href="/">{" ".join(fragments[start : start + 3])}</a>'
                ]
            while self._maybe(self._clutter / 5):
                fragments.insert(
                    self._random.choice([0, len(fragments) // 2, len(fragments)]),
                    self._inline_clutter(),
                )
            lines.append(" ".join(fragments))
        return f"<{self._text_tag}{self._text_attributes}>{'<br><br>'.join(lines)}</{self._text_tag}>"

    def _subheading(self) -> str:
        return self._kept(self._random.choice(["h2", "h2", "h3", "h4"]), 1, 8)

    def _list(self) -> str:
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dt"), ("dl", "dd")]
        )
        if self._maybe(0.25):
            item_template = f"<{item_tag}>{self._plain('{}') if self._maybe(0.5) else '{}'}</{item_tag}>"
            return f"<{list_tag}>{self._several(lambda: item_template.format(self._kept('p', 4, 30)), 2, 4)}</{list_tag}>"
        first_item = self._kept(item_tag, 1, 25, self._linked / 4)
        return f"<{list_tag}>{first_item}{self._several(lambda: self._kept(item_tag, 1, 25, 2 * self._linked), 1, 5)}</{list_tag}>"

    def _table(self) -> str:
        def build_row(cell_tag: str) -> str:
            return f"<tr>{self._several(lambda: self._kept(cell_tag, 1, 6), 2, 3)}</tr>"

        return f"<table>{build_row(self._random.choice(['th', 'td']))}{self._several(lambda: build_row('td'), 1, 3)}</table>"

    def _inset(self) -> str:
        if self._maybe(0.6):
            return self._kept(self._random.choice(["pre", "blockquote"]), 4, 50)
        if self._maybe(0.35):
            return (
                f"<details>{self._kept('summary', 1, 8)}{self._paragraph()}</details>"
            )
        return (
            self._figure()
            if self._maybe(0.5)
            else f"<blockquote>{self._kept('p', 4, 40)}</blockquote>"
        )

    def _figure(self) -> str:
        return f"<figure><img>{self._kept('figcaption', 4, 40)}</figure>"

    def _interruption(self) -> str:
        builders = [
            self._advert,
            self._advert,
            self._advert,
            self._teasers,
            self._form,
            self._notice,
            self._hidden,
        ]
        return self._random.choice(builders)() if self._maybe(self._clutter / 6) else ""

    def _inline_clutter(self) -> str:
        role = self._random.choice(["advert", "advert", "share"])
        tag_with_class = f'{self._random.choice(["span", "a"])} class="{self._random.choice(ROLE_WORDS[role].split())}"'
        start_tag, role = self._random.choice(
            [(tag_with_class, role), ("button", "share"), ("span hidden", "hidden")]
        )
        return f"<{start_tag}>{self._line(1, self._random.choice([2, 30]), role)}</{start_tag.split()[0]}>"

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1", "p"])
        site_name = self._link("header", 1, 3) if self._maybe(0.6) else self._line(1, 3)
        extra_html = self._some(lambda: self._prose("header", 3, 14), self._menu)
        return self._box("header", f"<{tag}>{site_name}</{tag}>{extra_html}")

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _footer(self) -> str:
        paragraphs = self._several(lambda: self._prose("footer", 3, 40), 1, 2)
        plain_text = (
            f"{self._random.choice(['&copy;', ''])} {self._line(3, 25, 'footer')}"
        )
        return self._box(
            "footer",
            self._some(self._links) + (plain_text if self._maybe(0.4) else paragraphs),
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._title("sidebar") + self._several(
                lambda: self._prose("sidebar", 10, 70), 1, 3
            )

        widget_builders = [
            build_about,
            build_about,
            self._teaser_list,
            self._links,
            self._advert,
            self._form,
        ]
        return self._box(
            "sidebar",
            self._several(lambda: self._random.choice(widget_builders)(), 1, 3),
        )

    def _teasers(self) -> str:
        return self._box("sidebar", self._teaser_list())

    def _teaser_list(self) -> str:
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("div", "div"), ("div", "article")]
        )
        has_summary = self._random.choice([0, 1])
        attributes = self._neutral()
        title_template = self._random.choice(["{}", "{}", "<h2>{}</h2>", "<h3>{}</h3>"])

        def build_teaser() -> str:
            summary = self._prose("sidebar", 8, 35) * has_summary
            return f"<{item_tag}{attributes}>{title_template.format(self._link('sidebar', 3, 10))}{summary}</{item_tag}>"

        return f"{self._title('sidebar')}<{list_tag}>{self._several(build_teaser, 1, 5)}</{list_tag}>"

    def _comments(self) -> str:
        list_tag, item_tag = self._random.choice(THREAD_TAGS)
        byline_tag = self._random.choice(["div", "div", "div", "p", "h3", "h4", "dt"])
        attributes, (has_byline, has_reply_link, is_plain_text) = self._attributes(
            "comments"
        ), map(self._maybe, (0.7, 0.4, 0.2))
        max_paragraphs = self._random.choice([1, 2, 2, 4])

        def build_comment() -> str:
            byline = (
                f"<{byline_tag}>{self._line(1, 4, 'comments')}</{byline_tag}>"
                * has_byline
            )
            body = (
                self._line(4, 70)
                if is_plain_text
                else self._several(lambda: self._prose(None, 4, 70), 1, max_paragraphs)
            )
            return f"<{item_tag}{attributes}>{byline}{body}{self._link('comments', 1, 1) * has_reply_link}</{item_tag}>"

        thread = self._several(build_comment, 1, 6)
        thread = (
            f"<{list_tag}>{thread}</{list_tag}>"
            if list_tag in ("ol", "dl") or self._maybe(0.3)
            else thread
        )
        return self._box("comments", self._title("comments") + thread, "section")

    def _notice(self) -> str:
        message = (
            self._prose("notice", 6, 40)
            if self._maybe(0.6)
            else self._line(6, 40, "notice")
        )
        return self._box(
            "notice",
            message
            + f"<button>{self._line(1, 2, 'notice')}</button>" * self._maybe(0.6),
        )

    def _advert(self) -> str:
        builder = self._random.choice(
            [
                self._link,
                self._prose,
                lambda role, *word_range: self._line(*word_range, role),
            ]
        )
        return self._box("advert", builder("advert", 2, 25))

    def _form(self) -> str:
        controls = f"<label>{self._line(1, 3, 'form')}</label><input><button>{self._line(1, 2, 'form')}</button>"
        inner_html = self._some(lambda: self._prose("form", 4, 25), rate=0.5) + controls
        return (
            self._box("form", inner_html)
            if self._maybe(0.3)
            else f"<form>{inner_html}</form>"
        )

    def _meta(self) -> str:
        role = self._random.choice(["meta", "share"])
        if self._maybe(0.3):
            return self._box(role, self._links())
        return self._box(
            role,
            self._line(1, 3, role)
            + self._several(lambda: self._link(role, 1, 2), 1, 4),
        )

    def _hidden(self) -> str:
        tag = self._random.choice(["div", "p"])
        return f"<{tag} hidden>{self._line(1, 40, 'hidden')}</{tag}>"

    def _links(self) -> str:
        if self._maybe(0.3):
            return self._several(lambda: self._link("menu", 1, 2) + " | ", 2, 7)
        return (
            f"<ul>{self._several(lambda: '<li>' + self._link('menu', 1, 2), 1, 8)}</ul>"
        )

    def _box(self, role: str, inner_html: str, semantic_tag: str = "div") -> str:
        plain_tag = "center" if self._maybe(0.03) else "div"
        tag = (
            SEMANTIC_TAGS.get(role, semantic_tag)
            if self._maybe(self._semantic)
            else plain_tag
        )
        attributes = (
            ""
            if tag not in ("div", "section") and self._maybe(0.6)
            else self._attributes(role)
        )
        if self._maybe(0.15):
            inner_html = (
                f"<div{self._attributes('content')}>{inner_html}</div>"
                if self._maybe(0.4)
                else self._plain(inner_html)
            )
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _plain(self, inner_html: str) -> str:
        return f"<div{self._neutral()}>{inner_html}</div>"

    def _attributes(self, role: str) -> str:
        class_name = self._random.choice(ROLE_WORDS[role].split())
        if role == "content" and self._misleading and self._maybe(0.5):
            role_word = self._random.choice(
                self._random.choice(list(ROLE_WORDS.values())).split()
            )
            return f' class="{class_name} {self._random.choice(MISLEADING_CLASS_NAMES).format(role_word)}"'
        return f' class="{class_name}"' if self._maybe(self._named) else self._neutral()

    def _neutral(self) -> str:
        return (
            f' class="{self._random.choice(NEUTRAL_CLASS_NAMES)}{self._random.randrange(9)}"'
            * self._maybe(self._classed)
        )

    def _kept(
        self, tag: str, min_words: int, max_words: int, link_probability: float = 0
    ) -> str:
        is_link = self._maybe(link_probability)
        self.main.append(
            " ".join(self._run(min_words, min(max_words, 8) if is_link else max_words))
        )
        text = (
            f'<a href="/">{escape(self.main[-1])}</a>'
            if is_link
            else escape(self.main[-1])
        )
        return f"<{tag}{self._anchor()}>{text}{self._some(self._inline_clutter, rate=self._clutter / 10)}</{tag}>"

    def _title(self, role: str) -> str:
        tag = self._random.choice(["h2", "h3", "h3", "h4", "div"] * 3 + ["h1"])
        return f"<{tag}{self._anchor()}>{self._line(1, 4, role)}</{tag}>" * self._maybe(
            0.6
        )

    def _anchor(self) -> str:
        return ' id="part"' * self._maybe(self._anchored)

    def _prose(self, role: str | None, min_words: int, max_words: int) -> str:
        return f"<{self._text_tag}>{self._line(min_words, max_words, role)}</{self._text_tag}>"

    def _link(self, role: str, min_words: int, max_words: int) -> str:
        return f' <a href="/">{self._line(min_words, max_words, role)}</a>'

    def _line(self, min_words: int, max_words: int, role: str | None = None) -> str:
        use_boilerplate = role and self._maybe(self._stock)
        return escape(
            self._random.choice(BOILERPLATE_PHRASES[role])
            if use_boilerplate
            else " ".join(self._run(min_words, max_words))
        )

    def _run(self, min_words: int, max_words: int) -> list[str]:
        start = self._random.randrange(len(self._words))
        num_words = self._random.randint(min_words, max_words)
        words = [
            self._words[index % len(self._words)]
            for index in range(start, start + num_words)
        ]
        return [
            *words[:-1],
            words[-1] + "." * self._maybe(0.7 if max_words > 14 else 0.3),
        ]

    def _some(self, *builders: Callable[[], str], rate: float | None = None) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(
            builder()
            for builder in shuffled
            if self._maybe(self._clutter if rate is None else rate)
        )

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability
