"""Main text of pages made up for the test: held-out layouts, odd markup, and pages written by hand."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from reelflow.llm.page_text import Trees, extract_texts, kept_blocks, learn_trees, main_text, marked_blocks
from reelflow.llm.page_tree import PageTree
from reelflow.llm.sample_pages import sample_page

PAGE = """<!DOCTYPE html><html><head><title>No &amp; text</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header class="site-header"><a href="/">Home of films</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Films</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as all do. Read more about them here.</p><button>Fine</button></div>
<div class="layout"><article><h1>A long&nbsp;night &lt;of&gt; films</h1><p>It began at nine, and <b>nobody</b> left<br>before
   morning. The hall was full.<p>Then came the rain &amp;amp; the bus, late as ever, to take us home.</p><!-- ad --><div class="ad">Buy popcorn!</div>
<ul><li>First, a comedy.</li><li>Second, a tragedy.</li></ul></article>
<aside class="sidebar"><ul><li><a href="/c">More nights</a></li></ul></aside></div>
<section class="comments"><div class="comment"><p>I was there, and it was lovely. Thank you all for coming.</p></div></section>
<form class="newsletter"><label>Mail</label><input name="m"></form><footer><p>&copy; The film club.</p></footer></body></html>"""
TEXT = ("A long night <of> films\n\nIt began at nine, and nobody left before morning. The hall was full.\n\n"
        "Then came the rain &amp; the bus, late as ever, to take us home.\n\nFirst, a comedy.\n\nSecond, a tragedy.")


@pytest.fixture(scope="module")
def trees(spark):
    return Trees(learn_trees(spark))


def test_held_out_layouts(trees):
    rng, right = Random(12345), 0
    for _ in range(200):
        tree = PageTree(sample_page(rng))
        kept = kept_blocks(tree.parents, trees.judge(np.array(tree.figures())).tolist())
        right += main_text(tree, kept) == main_text(tree, [bool(m) for m in marked_blocks(tree)])
        assert all(kept[parent] for parent, k in zip(tree.parents, kept) if k and parent >= 0)
    assert right >= 160


def test_pages(spark, trees):
    deep = "<div>" * 3000 + "<article><p>Far down, there is a sentence, and another.</p></article>"
    pages = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "</p></b><<>&#0;&bogus;", "x"),
             (5, "u", deep, "x"), (None, "u", "<article><p>Cut off in the middle, as pages are. <b>And then", "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    got = [(r.page_id, r.url, r.text) for r in extract_texts(table, trees).collect()]
    assert len(got) == 7 and got.count((1, "u", TEXT)) == 2
    assert (2, None, "") in got and (3, "u", "") in got
    assert (5, "u", "Far down, there is a sentence, and another.") in got
    assert (None, "u", "Cut off in the middle, as pages are. And then") in got
    assert extract_texts(table.limit(0), trees).isEmpty()


def test_choice_has_the_highest_sum():
    assert kept_blocks([-1, 0, 1, 1, 0, 4], [0, 3, -5, 1, -9, 2]) == [True, True, False, True, False, False]
