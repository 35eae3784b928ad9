"""Full HTML test pages modeled on common site layouts. All text and names are synthetic.

Each block of expected article text is wrapped in ⟦ and ⟧. A $name placeholder refers to an entry in PAGE_PARTS.
"""

import re
from html import unescape
from string import Template

PAGE_PARTS = {
    "title": "⟦Harbour bridge reopens after repairs⟧",
    "a": "⟦The old harbour bridge carried its first traffic in two years on Monday, after engineers replaced its "
    '<a href="/cables">main cables</a> and most of the deck.⟧',
    "b": "⟦Inspectors had closed it when they found that salt water had crept into the anchors at the northern end. "
    "Ferries took over, and the trip across town grew from <em>ten minutes</em> to nearly an hour.⟧",
    "c": "⟦It cost less than planned.⟧",
    "d": "⟦Work on the cycle lane starts in spring and should be finished, the council says, before the holidays.⟧",
    "e": "⟦&ldquo;We never doubted that it could be saved,&rdquo; the chief engineer told the crowd at the tower.⟧",
    "links": '<ul><li><a href="/">Front page</a></li><li><a href="/w">World</a><li><a href="/s">Sport</a></ul>',
    "opinion": "I crossed it this morning, and I must say that the new surface is far smoother than I had expected.",
    "blurb": "The Daily Gull has reported on the coast and its towns since the first lighthouse was built there.",
    "legal": "&copy; 2024 The Daily Gull. All rights reserved.",
}

SITES = {
    "encyclopedia": """<div id="page-base" class="noprint"></div><div id="content" class="wk-body" role="main"> <h1
        id="firstHeading" class="firstHeading">$title</h1><div id="bodyContent"><a class="sr-only" href="#n">Jump to
        navigation</a><div id="wk-content-text"><div class="wk-parser-output"><p>$a</p><p>$b</p> <div id="toc"
        class="toc" role="navigation"><h2>Contents</h2><ul><li><a href="#h">1 History</a><li> <a href="#u">2
        Use</a></ul></div><h2><span class="wk-headline" id="History">⟦History⟧</span></h2><p>$d</p> <table
        class="wikitable"><tr><th>⟦Year⟧<th>⟦Crossings⟧<tr><td>⟦1950⟧<td>⟦12,000⟧<tr><td>⟦2000⟧<td>⟦90,000⟧</table>
        <p>$e</p></div></div><div id="catlinks" class="catlinks"><a href="/c">Categories</a>: $links</div></div></div>
        <div id="wk-navigation"><h2>Navigation menu</h2>$links</div><div id="footer"><ul><li>$legal</ul></div>""",
    "manual": """<div class="wy-grid-for-nav"><nav class="wy-nav-side">$links</nav><section class="wy-nav-content-wrap">
        <div class="wy-nav-content"><div class="rst-content"><div role="navigation">$links</div> <div role="main"
        class="document"><section id="harbour-bridge"><h1>$title<a class="headerlink" href="#t">¶</a> </h1><p>$a</p><div
        class="admonition note"><p class="admonition-title">⟦Note⟧</p><p>$c</p></div> <section id="usage"><h2>⟦Usage⟧<a
        class="headerlink" href="#usage">¶</a></h2><p>$b</p> <div class="highlight-python"><div
        class="highlight"><pre>⟦<span class="n">cross</span>(bridge) <span class="comment">#
        slowly</span>⟧</pre></div></div><p>$d</p></section></section></div> <footer><a
        href="/n">Next</a><p>$legal</p></footer></div></div></section></div>""",
    "page builder": """<header class="site-header"><nav>$links</nav></header><div class="builder builder-12"> <section
        class="builder-section"><div class="builder-widget-wrap"><div class="builder-widget builder-widget-title"> <div
        class="builder-widget-container"><h1>$title</h1></div></div><div class="builder-widget builder-widget-text">
        <div class="builder-widget-container"><p>$a</p><p>$b</p><p>$c</p></div></div> <div class="builder-widget
        builder-widget-text"><div class="builder-widget-container"><p>$d</p><p>$e</p></div>
        </div></div></section></div><footer><div class="widget"><p>$blurb</p></div><p>$legal</p></footer>""",
    "hosted blog": """<div class="header section"><div class="widget Header"><h1 class="title"><a href="/">Gull
        notes</a> </h1><p class="description">Thoughts from the pier</p></div></div><div class="main section"><div
        class="widget Blog"> <div class="blog-posts hfeed"><div class="post hentry"><h3 class="post-title
        entry-title">$title</h3> <div class="post-body entry-content">$a<br><br>$b<br><br>$d</div><div
        class="post-footer">Posted by Jo at <a href="/t">9:15</a></div></div><div class="comments" id="comments"><h4>1
        comment:</h4><dl><dt>Ada said... <dd><p>$opinion</p></dl></div></div></div></div><div class="sidebar
        section"><div class="widget Profile"> <h2>About me</h2><p>$blurb</p></div></div>""",
    "newspaper": """<div class="masthead">$links</div><main><article><header><nav class="breadcrumb">$links</nav>
        <h1>$title</h1><p class="standfirst">$d</p><div class="byline">By <a href="/jo">Jo Marsh</a></div></header> <div
        class="share-tools">$links</div><figure><img src="b.jpg"><figcaption>⟦The bridge at dawn.⟧</figcaption>
        </figure><div class="article-body"><div class="text-block"><p>$a</p></div><div
        class="text-block"><p>$b</p></div> <div class="ad-wrapper"><p>Advertisement</p></div><div
        class="text-block"><p>$c</p></div> <div class="text-block"><p>$e</p></div></div></article><section
        class="more-stories"><h2>More stories</h2> <article><h3><a href="/f">Ferry crews say
        goodbye</a></h3><p>$blurb</p></article><article><h3><a href="/t">Tolls stay
        low</a></h3><p>$opinion</p></article></section></main><footer>$legal</footer>""",
    "opinion column": """<header>$links</header><main><article class="content content--comment tone-comment"> <div
        class="content__header"><h1>$title</h1></div><div class="content__body comment-piece"><p>$a</p><p>$b</p>
        <p>$d</p><p>$e</p></div></article><div id="comments"><div class="comment"><p>$opinion</p></div></div></main>
        <footer>$legal</footer>""",
    "mailed letter": """<div class="main-menu">$links</div><div class="container"><article class="newsletter-post post">
        <div class="post-header"><h1 class="post-title">$title</h1><h3 class="subtitle">$c</h3></div> <div
        class="available-content"><div class="body markup"><p>$a</p><p>$b</p><div class="subscription-widget-wrap">
        <p>Thanks for reading! Subscribe for free to receive new
        posts.</p><form><input><button>Subscribe</button></form> </div><h2 class="header-anchor-post">⟦What comes
        next⟧</h2><p>$d</p><blockquote><p>$e</p></blockquote></div></div> </article><div class="comment-list"><div
        class="comment-body"><p>$opinion</p></div></div></div>""",
    "utility classes": """<div class="flex min-h-screen"><div class="sticky top-0 z-10">$links</div> <div class="mx-auto
        max-w-2xl"><h1 class="text-3xl font-bold">$title</h1><div class="mt-6 space-y-4"> <p class="leading-7">$a</p><p
        class="leading-7">$b</p><h2 class="text-xl">⟦What comes next⟧</h2> <ul class="list-disc"><li>⟦A cycle
        lane⟧<li>⟦New lamps⟧</ul><p class="leading-7">$d</p></div></div> <div class="border-t py-8
        text-sm"><p>$legal</p>$links</div></div>""",
    "recipe": """<nav>$links</nav><main><article><h1>⟦Fisherman's soup⟧</h1><p>$a</p><div class="recipe-card"> <h2
        class="recipe-card-header">⟦Ingredients⟧</h2><ul class="ingredients"><li>⟦2 onions⟧<li>⟦500 g cod⟧<li>⟦Salt⟧
        </ul><h2 class="recipe-card-header">⟦Method⟧</h2><ol><li><div class="step"><p>⟦Fry the onions until soft.⟧</p>
        </div><li><div class="step"><p>⟦Add the fish and simmer for ten minutes.⟧</p></div></ol></div></article>
        <section class="reviews"><h2>Reviews</h2><div class="review"><p>$opinion</p></div><div class="review"> <p>Too
        salty for me.</p></div></section></main><footer>$legal</footer>""",
    "journal": """<header><nav>$links</nav></header><main><article><h1>$title</h1><section class="abstract">
        <h2>⟦Abstract⟧</h2><p>$a</p></section><section id="s1"><header><h2>⟦1 Introduction⟧</h2></header><p>$b</p>
        <p>$c</p></section><section id="s2"><h2 class="section-header">⟦2 Results⟧</h2><p>$d</p><table><thead> <tr
        class="header"><th>⟦Span⟧<th>⟦Load⟧</thead><tbody><tr class="odd"><td>⟦North⟧<td>⟦40 t⟧</table><p>$e</p>
        </section></article><aside><h2>Cited by</h2>$links</aside></main><footer>$legal</footer>""",
    "old home page": """<center><font size=2><a href="/">Home</a> | <a href="/l">Links</a> | <a href="/g">Guest book</a>
        </font></center><hr><table width=600><tr><td valign=top><font face=Arial><h2>$title</h2>$a<p>$b<p>$c<p>$d</font>
        </td></tr></table><hr><center><font size=1>$legal</font></center>""",
    "server form": """<form id="mainForm" method="post"><input type="hidden" name="state"><div id="top">$links</div>
        <div id="ctl00_panel"><h2>$title</h2><p>$a</p><p>$b</p><p>$d</p></div><div id="footer">$legal</div></form>""",
    "busy thread": """<nav>$links</nav><div id="primary"><div class="post"><h2>$title</h2><p>$a</p></div> <div
        id="comments"><h1>Responses</h1><div class="comment"><p>$opinion</p><p>$opinion</p><p>$opinion</p><p>$blurb</p>
        </div><div class="comment"><p>$opinion</p></div></div></div><footer>$legal</footer>""",
    "open dialog": """<div id="app" aria-hidden="true"><header>$links</header><main><h1>$title</h1><p>$a</p><p>$b</p>
        <p>$d</p></main><footer>$legal</footer></div><div role="dialog"><h2>Your privacy</h2><p>We and our partners
        store data on your device.</p><button>Agree</button></div>""",
    "live report": """<header>$links</header><main><h1>$title</h1><div class="updates"><article class="update">
        <h2>⟦First lorry crosses⟧</h2><p>$a</p></article><article class="update"><h2>⟦Crowd
        gathers⟧</h2><p>$b</p><p>$e</p> </article><article class="update"><h2>⟦Good
        morning⟧</h2><p>$d</p></article></div></main> <footer>$legal</footer>""",
    "sticky columns": """<div class="topbar">$links</div><div class="hero"><h1>$title</h1></div><div class="row"> <div
        class="col-8 sticky-sidebar-container"><div class="entry-content"><p>$a</p><p>$b</p><p>$d</p></div></div> <div
        class="col-4 sidebar"><p>$blurb</p></div></div><div class="footer">$legal</div>""",
    "questions": """<nav>$links</nav><main><h1>$title</h1><p>$a</p><div class="accordion"><div class="accordion-item">
        <h2 class="accordion-header">⟦Why was it closed?⟧</h2><div class="accordion-body"><p>$b</p></div></div> <div
        class="accordion-item"><h2 class="accordion-header">⟦Can I cycle over?⟧</h2><div class="accordion-body">
        <p>$d</p></div></div></div></main><footer>$legal</footer>""",
    "joined names": """<div id="topnav">$links</div><div id="maincontent"><h1>$title</h1><p>$a</p><div class="adbox">
        Cheap flights to the coast, book today.</div><p>$b</p><div class="cookiebar"><p>This site stores small files to
        measure its use.</p></div><p>$d</p><div class="commentlist"><p>$opinion</p><p>$opinion</p></div></div> <div
        id="rightsidebar"><p>$blurb</p></div><div id="sitefooter"><p>$blurb</p></div>""",
}

# Held-out set: the features and training layouts are never tuned on these pages, so the evaluation stays unbiased.
HELD_OUT_SITES = {
    "portal": """<div id="page"><div class="region region-header">$links</div><div class="layout-main"><div
        class="region region-content"> <div class="block block-page-title"><h1 class="page-title">$title</h1></div><div
        class="block block-system-main"> <article class="node node--type-article node--promoted"><div
        class="node__content"><div class="field field--name-body"> <p>$a</p><p>$b</p><p>$c</p></div><section
        class="field field--type-comment"><h2>Comments</h2><article class="comment"> <div class="field
        field--name-body"><p>$opinion</p></div></article></section></div></article></div></div> <div class="region
        region-sidebar-first"><p>$blurb</p></div></div><div class="region region-footer">$legal</div></div>""",
    "ministry": """<div class="gv-cookie-banner"><h2>Cookies on this site</h2><p>We use some essential cookies to make
        this service work.</p></div> <header class="gv-header">$links</header><div class="gv-width-container"><main
        class="gv-main-wrapper"><div class="gv-grid-row"> <div class="gv-grid-column-two-thirds"><h1
        class="gv-heading-xl">$title</h1><p class="gv-body-l">$d</p></div></div><div class="gv-grid-row"> <div
        class="gv-grid-column-two-thirds"><div class="gvspeak"><p>$a</p><h2 id="who-can-cross">⟦Who can
        cross⟧</h2><ul><li>⟦cars⟧<li>⟦buses⟧</ul><p>$b</p></div></div> <div class="gv-grid-column-one-third"><div
        class="related-navigation"><h2>Related
        content</h2>$links</div></div></div></main></div><footer>$legal</footer>""",
    "hashed names": """<div id="root"><div class="a b c"><div class="l m n">$links</div><article><div
        class="l"><section><div><div class="fr fs ft"><div class="ab cb"> <div class="ci bh"><div><h1
        class="pw-post-title fw">$title</h1></div><p class="pw-post-body-paragraph mk">$a</p><p
        class="pw-post-body-paragraph mk">$b</p> <h1 class="ni nj">⟦What comes next⟧</h1><p
        class="pw-post-body-paragraph mk">$d</p></div></div></div></div></section></div></article> <div class="qa
        qb"><h2>More from Jo</h2>$links</div></div></div>""",
    "code host": """<header class="AppHeader">$links</header><main><nav>$links</nav><div class="Layout
        Layout--sidebarPosition-end"><div class="Layout-main"> <article class="markdown-body entry-content"><div
        class="markdown-heading"><h1 class="heading-element">$title</h1><a class="anchor"
        href="#t"><svg></svg></a></div> <p>$a</p><div class="markdown-heading"><h2
        class="heading-element">⟦Install⟧</h2></div><div class="highlight"><pre>⟦make
        bridge⟧</pre></div><p>$d</p></article></div> <div
        class="Layout-sidebar"><h2>About</h2><p>$blurb</p></div></div></main><footer>$legal</footer>""",
    "static docs": """<header class="md-header"><nav>$links</nav></header><div class="md-container"><main
        class="md-main"><div class="md-sidebar md-sidebar--primary">$links</div> <div class="md-content"><article
        class="md-content__inner md-typeset"><h1 id="t">$title<a class="hash-link" href="#t">#</a></h1><p>$a</p> <h2
        id="limits">⟦Limits⟧<a class="hash-link" href="#limits">#</a></h2><dl><dt>⟦Weight⟧<dd>⟦Forty tonnes at
        most.⟧<dt>⟦Speed⟧<dd>⟦Thirty an hour.⟧</dl><p>$b</p></article></div></main> <footer
        class="md-footer">$legal</footer></div>""",
    "press release": """<div class="navbar">$links</div><div class="container"><div
        class="page-header"><h1>$title</h1></div><div class="row"><div class="col-md-9"> <p
        class="lead">$a</p><p>$b</p><p>$e</p><p>$d</p></div><div class="col-md-3"><div
        class="panel"><h4>Archive</h4>$links</div></div></div></div> <div class="footer"><p>$legal</p></div>""",
    "site kit": """<div class="header-wrapper">$links</div><div class="body-container"><div class="row-fluid"><div
        class="span12 widget-span widget-type-cell"> <div class="span12 widget-span
        widget-type-header"><h1>$title</h1></div><div class="span12 widget-span widget-type-rich_text"><span
        class="cos_wrapper cos_wrapper_meta_field"> <p>$a</p><p>$b</p><p>$d</p></span></div></div></div></div><div
        class="footer-wrapper"><p>$legal</p></div>""",
    "magazine": """<header class="gh-head">$links</header><main class="gh-main"><article class="article post"><header
        class="article-header gh-canvas"> <h1 class="article-title">$title</h1><p class="article-excerpt">$c</p><figure
        class="article-image"><img src=x><figcaption>⟦The north tower.⟧</figcaption></figure></header> <section
        class="gh-content gh-canvas"><p>$a</p><p>$b</p><hr><p>$d</p></section></article></main><section
        class="footer-cta"><h2>Sign up for more like this.</h2></section> <aside class="read-more-wrap"><article
        class="post-card"><h2><a href="/f">Ferry crews say
        goodbye</a></h2><p>$blurb</p></article></aside><footer>$legal</footer>""",
    "fast page": """<amp-sidebar id="s">$links</amp-sidebar><header><a href="/">The Daily Gull</a></header><article
        class="amp-wp-article"><header class="amp-wp-article-header"> <h1 class="amp-wp-title">$title</h1></header><div
        class="amp-wp-article-content"><p>$a</p><amp-ad width=300><div placeholder>Loading
        offers</div></amp-ad><p>$b</p> <amp-img src=x></amp-img><p>$e</p></div></article><amp-consent><div>May we store
        data on your device?</div></amp-consent><footer>$legal</footer>""",
    "novel": """<div id="header">$links</div><div id="main"><div class="chapter"><h3 class="title">⟦Chapter 4⟧</h3><div
        class="userstuff"><p>$a</p><p>⟦"Why?"⟧</p><p>⟦"Because."⟧</p> <p>⟦* * *⟧</p><p>$b</p><p>⟦Nobody
        moved.⟧</p></div></div><div id="feedback"><ul class="actions"><li><a href="#t">Top</a><li><a href="/5">Next
        Chapter</a></ul> <ol class="thread"><li class="comment"><blockquote
        class="userstuff"><p>$opinion</p></blockquote></ol></div></div><div id="footer">$legal</div>""",
    "local paper": """<div class="kopf">$links</div><div class="inhalt"><div class="artikel"><h1>$title</h1><p
        class="vorspann">$d</p><p>$a</p><p>$b</p><p>$e</p></div> <div class="kommentare"><h3>Leserbriefe</h3><div
        class="k"><b>Ada</b><p>$opinion</p></div><div class="k"><b>Bo</b><p>$blurb</p></div></div></div><div
        class="fuss">$legal</div>""",
    "paid story": """<nav>$links</nav><main><div class="story-header"><h1>$title</h1></div><div class="story-text
        subscriber-content ads-enabled"><p>$a</p><p>$b</p> <div class="inline-promo"><p>Read the Gull for a pound a
        month.</p></div><p>$d</p></div><div class="author-bio"><p>$blurb</p></div></main><footer>$legal</footer>""",
}


def page_and_article(markup: str) -> tuple[str, list[str]]:
    """Return the page HTML with the markers removed, and the expected article lines they enclosed."""
    annotated = Template(markup).substitute(PAGE_PARTS)
    lines = [
        " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
        for block in re.findall("⟦([^⟧]*)⟧", annotated)
    ]
    return (
        f"<!DOCTYPE html><html><body>{re.sub('[⟦⟧]', '', annotated)}</body></html>",
        lines,
    )
