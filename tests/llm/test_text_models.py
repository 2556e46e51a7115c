"""Toxicity on held-out texts, and page extraction on made-up pages."""

from __future__ import annotations

import random
import zlib

from almanac.llm.html_text import extracted_pages, main_text
from almanac.llm.toxicity import scored_documents

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("den", "fal", "gor", "his", "jum", "kit", "lop")]


def test_held_out_texts_are_told_apart(spark, documents):
    rng, texts, labels = random.Random(1), {}, []
    for n in range(900):
        words, toxic = rng.choices(WORDS, k=60), n % 5 == 1
        if toxic:
            words[rng.randrange(60)] = "grumble" + rng.choice("abcdefgh")  # stands for an insult, in made-up forms
        texts[n] = " ".join(words)
        labels.append((n, int(toxic) if n % 3 else None))
    texts |= {900: None, 901: ""}
    rows = scored_documents(documents(texts), spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == int(r.doc_id % 5 == 1) for r in tested) >= 0.95 * len(tested)
    assert {r.predicted for r in rows if r.doc_id >= 900} == {0}


def test_without_labels_nothing_is_toxic(spark, documents):
    rows = scored_documents(documents({1: "a b c"}), spark.createDataFrame([], "doc_id bigint, toxic int")).collect()
    assert [r.predicted for r in rows] == [0]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<div class="site-menu"><a href="/">Home</a> <a href="/b">More</a></div><div id="cookie-notice">We use cookies.</div>
<article><header><h1>The  title &amp; more</h1></header><p>First <b>bold</b>,
line.</p><div class="ad">Buy this now!</div><p>Short.</p><script>if (a < b) { x("<p>no</p>") }</script></article>
<section class="comments"><p>I read this and it was the best of all the articles that I have read on the subject.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_article_text():
    assert main_text(PAGE) == "The title & more\nFirst bold, line.\nShort."


def test_names_around_and_inside_articles():
    assert main_text('<div class="site no-sidebar"><article><p>Text.</p></article></div>') == "Text."
    assert main_text('<div class="site sidebar" id="search"><article><p>Text.</p></article></div>') == "Text."
    assert main_text('<article><header class="entry-header"><h1>Title</h1></header><p>Text.</p></article>') == "Title\nText."
    assert main_text('<article><h2 id="related-work">Related work</h2><h2 id="search">Search</h2><p>Text.</p></article>') == (
        "Related work\nSearch\nText.")


def test_articles_that_others_wrote():
    page = ('<main><article><p>Text.</p></article><div class="comments-area"><article class="comment-body"><p>I like it.</p></article></div>'
            '<div class="related-posts"><article><p>Another one.</p></article></div></main>')
    assert main_text(page) == "Text."


def test_end_tags_left_out():
    assert main_text("<html><head><title>No</title><body><article><p>Text.</p></article></body></html>") == "Text."
    assert main_text("<head><meta charset=utf-8><title>No</title><article><p>Text.") == "Text."
    assert main_text('<article><p class="ad">Buy!<p>One.<p>Two.<div>Three.</div></article>') == "One.\nTwo.\nThree."
    assert main_text('<article><ul><li class="ad">Buy!<ul><li>Now!</ul>Or not!<li>One.</ul></article>') == "One."
    assert main_text('<article><dl><dt class="ad">Buy!<dd>One.<dt>Two.</dl></article>') == "One.\nTwo."
    assert main_text('<article><table><tr class="ad"><td>Buy!<table><tr><td>Now!</table><tr><td class="ad">Buy!<td>One.<th>Two.</table></article>') == (
        "One.\nTwo.")


def test_blocks_without_article_markup():
    long = "This is a block of the running text that has many of the words which are in all of the texts."
    page = (f"<div><a href=x>One</a></div><div><a href=y>Two</a></div><p>{long}</p><p>Short one.</p><p>{long}</p>"
            "<div>Tail</div><div><a href=z>Three</a></div><div>Imprint</div>")
    assert main_text(page) == f"{long}\nShort one.\n{long}\nTail"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>cut &am"), (4, "u", "<article><p>open <a href='"), (None, "u", "<!-- x")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extracted_pages(pages).collect()}
    assert rows == {1: ("", 0), 2: ("", 0), 3: ("cut &am", 7), 4: ("open", 4), None: ("", 0)}


def test_links_inside_articles_stay():
    linked = '<article><h1><a href="/post">Title</a></h1><p>Text.</p><ul><li><a href="/a">First source</a></li><li><a href="/b">Second</a></li></ul></article>'
    assert main_text(linked) == "Title\nText.\nFirst source\nSecond"
    unclosed = '<article><p>One <a href="/x">two</p><p>Three.</p></article>'
    assert main_text(unclosed) == "One two\nThree."
    # Outside of articles an unclosed link ends with its block, and one without a target is none.
    outside = "<div><p><a href='/x'>Menu</p></div><p><a name='top'>{0}</a></p><nav>More</nav>".format("This is the text that was to be read by all of them, and it is long enough.")
    assert main_text(outside).startswith("This is the text")


def test_inline_side_elements_go():
    for element in ("<button>Buy</button>", "<noscript>Buy</noscript>", "<textarea>Buy</textarea>", "<svg><text>Buy</text></svg>",
                    "<iframe>Buy</iframe>", '<span class="ad">Buy</span>'):
        assert main_text(f"<article><p>Before {element} after.</p></article>") == "Before after."
        assert main_text(f"<article><p>Before {element[:element.rindex('<')]}</p><p>after.</p></article>") == "Before\nafter."
    assert main_text('<article><div>One<span class="ad">Buy<div>now</div></span></div><p>Two</p></article>') == "One\nTwo"
