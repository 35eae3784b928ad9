"""All HTML pages in this module are synthetic test data."""

import re
from html import unescape

import numpy as np
import pytest

from gapcube.llm.html_blocks import lines_of, split_blocks
from gapcube.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    generate_layout_examples,
    main_texts,
)
from gapcube.llm.html_features import hash_word_frequencies
from gapcube.llm.html_roles import ROLES, infer_roles
from gapcube.llm.lstm import BiLstm
from gapcube.llm.queries import page_main_text, read_table
from tests.llm.corpus import documents, sort_rows, read_table_rows
from tests.llm.site_pages import HELD_OUT_SITES, SITES, page_and_article
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    "Harbour bridge reopens after repairs",
    "The old harbour bridge carried its first traffic in two years on Monday, after engineers replaced its cables.",
    "It cost less than planned.",
    "What comes next",
    "Work on the cycle lane starts in spring and should be finished, the council says, before the summer holidays.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p>{{}}<h2>{}</h2><p>{}</p>".format(*ARTICLE)
LINKS = '<ul><li><a href="/">Front page</a></li><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul>'
READER_COMMENT = "I crossed it this morning, and I must say that the new surface is far smoother than I had expected."
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Gull</h1><nav>{LINKS}</nav></header><main><article>
        {BODY.format("<aside>Try our crossword, free for a month.</aside>")}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <form><label>Email</label><input><button>Join</button></form><footer><p>&copy; The Daily Gull</p></footer>""",
    "named boxes": f"""<div id="cookieBanner"><p>This site stores cookies to measure its use.</p></div>
        <div class="top-menu">{LINKS}</div><div class="wrap has-sidebar"><div class="post-body">
        {BODY.format('<div class="ad-slot">Cheap flights to the coast, book today.</div>')}</div>
        <div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div></div>
        <div class="comment-list"><div class="comment"><div class="content"><p>{READER_COMMENT}</p></div></div></div>""",
    "anonymous boxes": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{BODY.format("")}</div>
        <div class="x4"><h3>Most read</h3>{LINKS}</div></div><div class="x5"><h3>Comments</h3>
        <div class="x6"><div>Ada says:</div><p>{READER_COMMENT}</p></div><div class="x6"><div>Bo says:</div><p>{READER_COMMENT}</p>
        </div></div><div class="x7">&copy; 2024 The Daily Gull. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY.format('<p hidden>Please wait.</p>')}</table><center>{LINKS}</center>",
    "custom elements": f"""<app-root><site-header><a href="/">The Daily Gull</a></site-header><story-view>
        {BODY.format("<ad-slot>Cheap flights to the coast, book today.</ad-slot>")}</story-view>
        <comment-thread><p>{READER_COMMENT}</p></comment-thread><site-footer>Made by gulls</site-footer></app-root>""",
    "blog": f"""<div id="page" class="site sidebar-right menu-dark"><a class="screen-reader-text" href="#c">Skip</a>
        <header class="site-header"><nav>{LINKS}</nav></header><main class="site-main">
        <article class="post-7 post type-post hentry category-advertisement tag-cookies">{BODY.format("")}
        <footer class="entry-footer">Posted in <a href="/c">Bridges</a></footer></article>
        <div id="comments" class="comments-area"><ol><li class="comment"><article class="comment-body"><p>{READER_COMMENT}</p>
        </article></li></ol></div></main></div>""",
}
MISLEADING_CLASSES = [
    "post hentry category-legal",
    "post has-comments",
    "post tag-social-media author-jane comments-open",
    "story sponsored share-enabled layout-sidebar",
]

# Maps markup appended to an article to the extra lines expected in the extracted text.
END_TAG_CASES = {
    '<p>New cables <span class="advert">Buy rope now!</span> were fitted.</p>': [
        "New cables were fitted."
    ],
    "<p>New lamps were installed.<span hidden>SECRET</span><button>Share</button></p>": [
        "New lamps were installed."
    ],
    '<p><i style="display: none">No. </i>The <a title="a hidden gem">tower</a> stays shut.': [
        "The tower stays shut."
    ],
    "<p>It said on <relative-time>Monday</relative-time> that tolls will not rise.</p>": [
        "It said on Monday that tolls will not rise."
    ],
    '<p><author-name>Jo</author-name> and <span class="comment">others</span> agreed.': [
        "Jo and others agreed."
    ],
    "<p>The first line of a verse,<br>and the second line.</p>": [
        "The first line of a verse, and the second line."
    ],
    '<ul><li>Two lanes are open.<li>Lorries must wait.<li><a href="/r">The full report</a></ul>': [
        "Two lanes are open.",
        "Lorries must wait.",
        "The full report",
    ],
}

TOPICS = [
    "Side effects",
    "2. Related work",
    "Social impact",
    "Search and rescue",
    "Discussion",
    "In popular culture",
]
TOPICS += ["Legal issues", "Advertisement revenue", "Cookies"]
ANCHORED_SECTION_TEMPLATES = [
    '<h2 id="{slug}">{topic}</h2><p>{text}</p>',
    '<section id="{slug}"><h2>{topic}</h2><p>{text}</p></section>',
    '<h2><span class="headline" id="{slug}">{topic}</span></h2><p>{text}</p>',
    "<details><summary>{topic}</summary><p>{text}</p></details>",
]
HARMLESS_ATTRIBUTES = [
    'id="4ad1"',
    'id="3f2c9ad1-77be-4c01-9d2e-aa01bc34de56"',
    'class="css-1ad3xq"',
    'class="sc-kAdXeD"',
    'class="hidden md:block"',
    'class="d-none d-lg-block"',
    'style="backface-visibility: hidden"',
]
BOILERPLATE_TAGS = [
    '<div id="ad1">',
    '<div class="ad300x250">',
    '<div id="slot-ad-3f2c">',
    '<div id="comments"><h2>Comments</h2>',
    '<div id="reader-comments"><h2>Reader comments</h2>',
    '<div id="related-posts"><h3>Related posts</h3>',
]


def wrap_in_article(markup: str) -> str:
    """Build a page with the markup inserted between the article's third and fourth blocks."""
    return f"<nav>{LINKS}</nav><main><article>{BODY.format(markup)}</article></main><footer>&copy; Gull</footer>"


def extract_block_texts(html: str) -> list[str]:
    return [block.text for block in split_blocks(html)[0]]


@pytest.fixture(scope="module")
def labeller(spark, small_dir) -> BiLstm:
    return fit_labeller(generate_layout_examples(read_table(spark, small_dir, "pages")))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a\n <b>b</b>c&amp;lt;&#x41;&nbsp;<p>d<br>e<br> <br/>f<hr>g",
            ["a bc&lt;A", "d e", "f", "g"],
        ),
        (
            '<script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no</p> --><title>t</title>yes',
            ["yes"],
        ),
        ('<div title="a>b" x=it\'s>1 < 2</span></div></div>3', ["1 < 2", "3"]),
        ("<svg/>shown<svg><text>no</text></svg><script>never closed", ["shown"]),
        ("cut <a href='", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        (f"&#{'0' * 5000}65;&#x{'0' * 5000}42;&#{'0' * 5000};&#0001114112;", ["AB��"]),
    ],
    ids=range(7),
)
def test_splits_malformed_markup_into_blocks(html, blocks):
    assert extract_block_texts(html) == blocks


@pytest.mark.parametrize(
    "html",
    [
        "<template><template><p>no</p></template><p>no</p></template>yes",
        "<datalist><option>no</datalist><noembed>no</noembed><noframes><p>no</noframes>yes",
        "<script src=/code/>no</script><svg class='x'/><svg class=x />yes",
    ],
)
def test_skips_non_rendered_elements(html):
    assert extract_block_texts(html) == ["yes"]


@pytest.mark.parametrize(
    "markup", ANCHORED_SECTION_TEMPLATES, ids=["heading", "section", "span", "summary"]
)
def test_keeps_sections_with_boilerplate_like_headings(labeller, markup):
    slugs = ["-".join(re.findall("[a-z]+", topic.lower())) for topic in TOPICS]
    pages = [
        wrap_in_article(markup.format(slug=slug, topic=topic, text=ARTICLE[1]))
        for slug, topic in zip(slugs, TOPICS)
    ]
    expected = [
        "\n".join([*ARTICLE[:3], topic, ARTICLE[1], *ARTICLE[3:]]) for topic in TOPICS
    ]
    assert main_texts(pages, labeller) == expected


@pytest.mark.parametrize("attributes", HARMLESS_ATTRIBUTES)
def test_keeps_text_with_generated_or_responsive_attributes(labeller, attributes):
    expected = "\n".join([*ARTICLE[:3], ARTICLE[1], *ARTICLE[3:]])
    assert main_texts(
        [wrap_in_article(f"<p {attributes}>{ARTICLE[1]}</p>")], labeller
    ) == [expected]


@pytest.mark.parametrize("opening", BOILERPLATE_TAGS)
def test_removes_boilerplate_with_numbered_names_or_ids_matching_headings(
    labeller, opening
):
    assert main_texts(
        [wrap_in_article(f"{opening}<p>{READER_COMMENT}</p></div>")], labeller
    ) == ["\n".join(ARTICLE)]


def test_inline_leaves_get_separate_paths_and_are_reassembled_in_order():
    blocks, _ = split_blocks(
        "<p>a<button>b<i hidden>c</i>d</button>e<b class=ad> f </b>g<u hidden>h<p>i<x-y>j</x-y>"
    )
    paths = [
        (block.text, block.element.tag, block.element.parent.tag) for block in blocks
    ]
    assert paths[:3] == [
        ("ae g", "p", "html"),
        ("bd", "button", "p"),
        ("c", "i", "button"),
    ]
    assert lines_of(blocks) == ["abcde f gh", "ij"] and paths[-1] == ("ij", "p", "html")


def test_hashes_whole_words_case_insensitively():
    buckets = (
        hash_word_frequencies(
            ["comment", "COMMENT", "commerce", "привет", "Привет", "природа"]
        )
        .argmax(axis=1)
        .tolist()
    )
    assert (
        buckets[0] == buckets[1] != buckets[2]
        and buckets[3] == buckets[4] != buckets[5]
    )


def test_layout_examples_sample_words_from_entire_page(spark):
    page = "<p>" + "early " * 3000 + "<p>" + "late " * 3000
    examples_df = generate_layout_examples(
        documents(spark, [(1, "u", page)], PAGE_SCHEMA), count=20
    )
    sampled_words = {
        word for (text,) in collect_sorted(examples_df, "text") for word in text.split()
    }
    assert examples_df.count() >= 20 and {"early", "late"} <= sampled_words


@pytest.mark.parametrize("tag", ["svg", "object", "canvas", "video", "audio", "select"])
def test_unclosed_non_rendered_element_closes_with_parent(tag):
    assert extract_block_texts(f"<div>a<{tag} src=x>no</div><article>b</article>") == [
        "a",
        "b",
    ]
    assert extract_block_texts(
        f"<p><span><{tag}>no</span>a</p><h2><{tag}></h3>b<{tag}>no</{tag}>"
    ) == ["a", "b"]
    nested_block_texts = extract_block_texts(
        f"<div><{tag}><div>x</div></i>y<script>'</div>'</script>z</div>a"
    )
    assert nested_block_texts == (["x", "yz", "a"] if tag == "svg" else ["a"])
    assert extract_block_texts(f"a <{tag}><{tag}></{tag}><p>no</{tag}>b<{tag}>no") == [
        "a b"
    ]
    assert extract_block_texts(
        f"<ul><li><{tag}>no<li>a</ul><p><{tag}><p>b</p><svg><path><div>c"
    ) == ["a", "b", "c"]
    assert extract_block_texts(f"<p>a<{tag}><p>no</p></{tag}></p>") == ["a"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(inputs=4, units=3, dtype=np.float64)
    sequences = [rng.standard_normal((length, 4)) for length in (5, 1, 3)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]

    def compute_loss() -> float:
        probabilities = np.concatenate(network.predict(sequences))
        targets = np.concatenate(labels)
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(sequences, labels).items():
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        network.weights[name] -= perturbation


def test_predictions_are_bidirectional_and_independent_across_sequences():
    network = BiLstm(inputs=4, dtype=np.float64)
    sequence = np.random.default_rng(0).standard_normal((9, 4))
    full, without_first, without_last, empty = network.predict(
        [sequence, sequence[1:], sequence[:-1], sequence[:0]]
    )
    assert without_first[3] != full[4] != without_last[4] and len(empty) == 0
    assert network.predict([sequence[1:]])[0] == pytest.approx(without_first)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(labeller, layout):
    assert (
        main_texts([f"<html><body>{LAYOUTS[layout]}</body></html>"], labeller)[0].split(
            "\n"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("site", SITES | HELD_OUT_SITES)
def test_keeps_all_article_lines_for_every_site(labeller, site):
    page, article = page_and_article((SITES | HELD_OUT_SITES)[site])
    assert [
        line for line in main_texts([page], labeller)[0].split("\n") if line in article
    ] == article


@pytest.mark.parametrize("sites", [SITES, HELD_OUT_SITES], ids=["known", "held out"])
def test_extracts_exact_article_for_nearly_all_sites(labeller, sites):
    pages, articles = zip(*map(page_and_article, sites.values()))
    results = zip(sites, main_texts(pages, labeller), articles)
    mismatched_sites = [
        site for site, text, article in results if text.split("\n") != article
    ]
    assert len(mismatched_sites) <= len(sites) // 9, mismatched_sites


def test_strips_permalink_symbols_from_headings():
    html = '<h2>Use<a href="#u">¶</a></h2><h2>C<b>#</b> <a href="#c">&#35;</a></h2><p>Dial <a href="/">#</a></p>'
    assert extract_block_texts(html) == ["Use", "C#", "Dial #"]


def test_infers_roles_from_concatenated_class_names():
    roles = {
        "topnav": "menu",
        "adbox": "advert",
        "commentlist": "comments",
        "rightsidebar": "sidebar",
    }
    assert all(
        infer_roles("div", f'class="{name}"')[1] == ROLES[role]
        for name, role in roles.items()
    )
    assert not any(
        infer_roles("div", f'class="{name}"')[1]
        for name in ("address", "upload", "formula", "footnote")
    )


@pytest.mark.parametrize("ending", END_TAG_CASES, ids=range(len(END_TAG_CASES)))
def test_removes_only_inline_boilerplate_from_sentences(labeller, ending):
    for opening, closing in [
        ("<article>", "</article>"),
        ('<div class="entry">', "</div>"),
    ]:
        page = f"<body><nav>{LINKS}</nav>{opening}{BODY.format('')}{ending}{closing}<footer>&copy; Gull</footer>"
        assert (
            main_texts([page], labeller)[0].split("\n")
            == ARTICLE + END_TAG_CASES[ending]
        )


@pytest.mark.parametrize("classes", MISLEADING_CLASSES)
def test_article_classes_do_not_affect_extraction(medium_dir, labeller, classes):
    htmls = [html for (html,) in read_table_rows(medium_dir, "pages", "html")]
    modified_htmls = [
        html.replace("<article>", f'<article class="{classes}">') for html in htmls
    ]
    assert modified_htmls != htmls and main_texts(
        modified_htmls, labeller
    ) == main_texts(htmls, labeller)


def test_unseen_layouts_meet_f1_threshold(spark, medium_dir, labeller):
    htmls, expected = zip(
        *generate_layout_examples(
            read_table(spark, medium_dir, "pages"), count=300, seed=1
        ).collect()
    )
    actual_lines, expected_lines = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (main_texts(htmls, labeller), expected)
    )
    assert (
        2
        * len(actual_lines & expected_lines)
        / (len(actual_lines) + len(expected_lines))
        >= 0.98
    )


def test_returns_one_row_per_edge_case_page(spark, labeller):
    lines = [
        f"Paragraph number {number} of a very long article." for number in range(5000)
    ]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{LINKS}</nav><footer>&copy; Gull</footer>", ""),
        *[(3, "u", f"<p>{READER_COMMENT}</p>", READER_COMMENT)] * 2,
        (4, "u", READER_COMMENT, READER_COMMENT),
        (5, "u", "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        (
            6,
            "u",
            "<div>" * 20_000 + f"<article><p>{READER_COMMENT}" + "</li>" * 20_000,
            READER_COMMENT,
        ),
    ]
    extracted_df = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGE_SCHEMA), labeller
    )
    assert collect_sorted(extracted_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_trains_labeller_on_empty_table(spark):
    pages_df = documents(spark, [], PAGE_SCHEMA)
    assert extract_main_text(
        pages_df, fit_labeller(generate_layout_examples(pages_df, count=20), epochs=1)
    ).isEmpty()


def test_query_returns_exact_article_element_text(spark, medium_dir):
    expected = []
    for page_id, url, html in sorted(
        read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        fragments = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(page_main_text(spark, medium_dir)) == expected
