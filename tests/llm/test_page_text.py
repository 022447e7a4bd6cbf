"""Main text of pages: labelled pages that were not learned from, written-out pages, and the table."""

from __future__ import annotations

import html
import os
import random
import re

import numpy as np
import pytest

from larder.llm import page_text
from larder.llm.chains import decode


@pytest.fixture(scope="module")
def chain():
    return page_text.train()


def test_held_out_pages(chain):
    rng, right, total = random.Random(99), 0, 0
    for _ in range(200):
        found = page_text.blocks(page_text.example_page(rng))
        tags = decode(chain, page_text.features([found]), np.array([0, len(found)]))
        right += sum(bool(t) == (b.text[0] == "+") for t, b in zip(tags, found, strict=True))
        total += len(found)
    assert right >= 0.98 * total


def test_written_out_pages(spark, chain):
    pages = [
        (1, "u", "<body><div class='cookie-notice'>We use cookies.</div><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;three <b>four</b>.<br>Five"
                 "<p>Six &lt;b&gt;<script>x('</p>')</script><div class=comments><p>Nice article, thank you!</p></div></article><footer>&copy; us</footer>"),
        (2, None, "<div id=sidebar>Links</div><div class=content><p>Only text here, with a full stop.</p></div>"),
        (3, "u", None), (4, "u", ""), (4, "u", ""), (5, "u", "<!-- open <p>never"), (None, "u", "<p <p><a href='"), (6, "u", "<article>" + "<p>word " * 20_000),
    ]
    out = page_text.page_texts(spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string"), chain).collect()
    texts = {r.page_id: r.text for r in out}
    assert len(out) == len(pages)
    assert texts[1] == "A & B\nOne two three four. Five\nSix <b>"
    assert texts[2] == "Only text here, with a full stop."
    assert texts[3] == texts[4] == texts[5] == texts[None] == ""
    assert texts[6] == "\n".join(["word"] * 20_000)


def test_names_next_to_the_text_count_however_many_stand_around(spark, chain):
    outer = " ".join(f"theme{a}{b}" for a in "abcdefgh" for b in "vwxyz")
    page = f"<body class='{outer}'><article><p>The story goes on here.</p><div class=comments><p>Nice article, thank you!</p></div></article></body>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert page_text.page_texts(pages, chain).first().text == "The story goes on here."


#: Pages in the manner of common publishing systems. All text is made up; main text begins with "Main".
LAYOUTS = {
    "comments as articles": """<body class="single single-post"><div id="page" class="site"><header class="site-header"><a>My blog</a></header>
        <div id="content"><article class="post type-post"><h1 class="entry-title">Main title</h1><div class="entry-content"><p>Main one.</p><p>Main two, longer than before.</p></div></article>
        <div id="comments"><h2>Two thoughts</h2><ol><li><article class="comment-body"><footer>Ann says:</footer><p>I liked this very much, thanks for the long text.</p></article></li>
        <li><article class="comment-body"><footer>Bo says:</footer><p>So did I.</p></article></li></ol></div></div><footer>Proudly made</footer></div></body>""",
    "sticky header": '<body class="sticky-header"><div class="post-body"><h1>Main title</h1><p>Main one.</p><p>Main two.</p></div><div class="footer">Imprint</div></body>',
    "no ads": '<body class="no-ads"><nav><a>Home</a></nav><div class="post-body"><p>Main one.</p><p>Main two.</p></div></body>',
    "only the text": '<body class="no-ads sticky-header"><div class="post-body"><p>Main one is a sentence.</p><p>Main two is another one.</p></div></body>',
    "sidebar in a wrapper's name": """<body><div class="layout has-sidebar"><main><h1>Main title</h1><p>Main one goes here.</p><p>Main two goes there.</p></main>
        <div class="sidebar"><h3>Popular</h3><ul><li><a>Ten tips</a></li><li><a>Five tricks</a></li></ul></div></div><footer>Contact us</footer></body>""",
    "wiki": """<body class="skin-vector ns-0"><div id="content" class="wiki-body" role="main"><h1 id="firstHeading">Main title</h1><div id="bodyContent"><p>Main one is about <a>things</a> and more.</p>
        <h2>Main part</h2><p>Main two is about <a>other things</a>.</p></div></div><div id="navigation"><ul><li><a>Random page</a></li><li><a>Help</a></li></ul></div><div id="footer"><p>Text is free to use.</p></div></body>""",
    "news": """<body><header class="masthead"><nav><a>World</a><a>Sport</a></nav></header><main><article><header><h1>Main title</h1></header><div class="article__body"><p>Main one.</p>
        <aside class="related"><h3>Read more</h3><a>Another story entirely</a></aside><p>Main two.</p></div></article></main><div class="newsletter-signup"><p>Get our letter every day.</p></div></body>""",
    "many comments": '<body><section class="story"><p>Main one is short.</p></section><section class="responses">' + "<div class=response><h4>Someone</h4><p>This is a long answer to the story, with many words in it.</p></div>" * 6 + "</section></body>",
    "cookie bar": '<body><div id="cookie-consent"><p>We use cookies to make this page better.</p><button>Fine</button></div><div class="content"><p>Main one.</p><p>Main two.</p></div></body>',
    "tables for layout": """<body><table><tr><td class="menu"><a>Start</a> <a>News</a></td><td class="text"><p>Main one stands in a cell.</p><p>Main two as well.</p></td></tr></table></body>""",
    "nested wrappers": '<body><div id="root"><div class="app"><div class="container"><div class="row"><div class="col"><article><p>Main one.</p><p>Main two.</p></article></div></div></div><div class="footer-links"><a>Terms</a><a>Privacy</a></div></div></div></body>',
    "share bar": '<body><article class="post"><h1>Main title</h1><div class="share-buttons"><a>Tell a friend</a></div><div class="content"><p>Main one.</p></div><div class="tags"><a>food</a><a>cake</a></div></article><footer><p>All rights reserved.</p></footer></body>',
    "lists and quotes": '<body><nav><a>Home</a></nav><main><h1>Main title</h1><ul><li>Main point one</li><li>Main point two</li></ul><blockquote>Main quote.</blockquote><pre>Main code</pre></main><aside><p>Our sponsors are nice.</p></aside></body>',
    "login form": '<body><form class="login"><label>Name</label><input><button>Enter</button></form><div id="main"><p>Main one.</p><p>Main two.</p></div><div class="legal">Company details</div></body>',
    "comments inside the article": '<body><article><h1>Main title</h1><p>Main one.</p><section id="comments-section"><h3>Comments</h3><div class="comment"><p>First! Nice article.</p></div></section></article></body>',
    "camel case": '<body><div class="siteNav"><a>Shop</a><a>Help</a></div><div class="articleBody"><p>Main one.</p><p>Main two.</p></div><div class="siteFooter"><p>Write to us.</p></div></body>',
    "author box": '<body><main><article><p>Main one has a full stop.</p><p>Main two has one too.</p></article><div class="author-box"><p>Kim writes about food and travel.</p></div></main><footer>Made with care</footer></body>',
    "breadcrumbs": '<body><ol class="breadcrumb"><li><a>Home</a></li><li><a>Recipes</a></li></ol><div class="recipe-content"><h1>Main title</h1><p>Main one.</p></div><div class="pagination"><a>Next page</a></div></body>',
    "old blog": """<body><div id="header">My diary</div><div id="main"><div class="post"><h3 class="post-title">Main title</h3><div class="post-body">Main one without paragraphs.</div></div></div>
        <div id="sidebar"><h2>Archive</h2><ul><li><a>May</a></li></ul></div><div id="footer">Powered by hand</div></body>""",
    "notice on top": '<body><div role="alert" class="notice"><p>Our shop is closed on Monday.</p></div><main class="page"><h1>Main title</h1><p>Main one.</p><p>Main two.</p></main></body>',
    "magazine": """<body class="home-2 has-cookie-bar"><div class="top-bar"><a>Subscribe</a></div><div class="container wide"><section class="story-wrap"><h2>Main title</h2><div class="rich-text"><p>Main one, with a thought.</p>
        <figure><figcaption>Main caption</figcaption></figure><p>Main two, with another.</p></div></section><section class="recommended"><h3>You may like</h3><p>A short teaser of a story.</p></section></div></body>""",
    "forum-like answers": """<body><article class="entry"><h1>Main question</h1><p>Main one tells what is wrong.</p></article><div id="disqus_thread" class="discussion"><div class="content"><p>Have you tried again?</p></div>
        <div class="content"><p>Yes, it works now, thanks a lot for the good help.</p></div></div><nav class="pager"><a>Older</a></nav></body>""",
    "shop guide": '<body><header><div class="promo-banner"><p>Free delivery this week!</p></div><nav><a>Sale</a></nav></header><main id="content"><section><h2>Main part</h2><p>Main one.</p></section><section><h2>Main other part</h2><p>Main two.</p></section></main></body>',
    "right rail": '<body class="with-comments left-nav"><div class="wrap with-comments"><div class="entry"><p>Main one.</p><p>Main two.</p><p>Main three.</p></div><div class="widget"><p>Weather: sunny.</p></div></div></body>',
}


def test_layouts_of_common_systems(spark, chain):
    pages = spark.createDataFrame([(i, name, page) for i, (name, page) in enumerate(LAYOUTS.items())], "page_id long, url string, html string")
    texts = {r.url: r.text.split("\n") for r in page_text.page_texts(pages, chain).collect()}
    want = {name: [b.text for b in page_text.blocks(page) if b.text.startswith("Main")] for name, page in LAYOUTS.items()}
    assert {name: text for name, text in texts.items() if text != want[name]} == {}


def test_pages_table(spark, sf001):
    source = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for r in page_text.main_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*?)</article>", source[r.page_id], re.DOTALL)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text)
