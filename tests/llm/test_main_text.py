"""Main text of pages: blocks of awkward markup, and articles found in layouts not trained on."""

import random

import numpy as np
import pytest

from lorekeep.llm import main_text as mt
from lorekeep.llm.page_blocks import read_blocks
from lorekeep.llm.page_layouts import LayoutMaker

# Invented prose for the pages of this test.
_PARTS = random.Random(8)
_WORDS = "the grey fox went over old bridge before rain came down nobody in town had seen such snow and few believed it".split()
SENTENCES = [" ".join(_PARTS.choices(_WORDS, k=_PARTS.randint(5, 30))).capitalize() + "." for _ in range(800)]

BLOG = """<!doctype html><html><head><title>No text</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Hill News</a><p>Stories from the hill</p></header>
<nav class="main"><ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul></nav>
<div class="cookie-banner"><p>We use cookies to make this page work for you.</p><button>Fine</button></div>
<div class="layout"><div class="post-content"><h1>A &amp; B</h1>
<p>First&nbsp;line,<br>second   line with <a href="/x">a link</a>.<p>Unclosed <b>bold paragraph
<div class="ad-box">Buy two hats and get a third one today.</div>
<h2>Later</h2><ul><li>One thing</li><li>Another thing</li></ul><script>var a = "<p>no</p>";</script>
<p>The end of the story came as everybody had expected it to.</p></div>
<aside><h3>Related</h3><a href="/r">Ten more hats</a></aside></div>
<form class="signup"><label>Your address</label><input name="m"></form>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I liked this story very much, thank you for it.</p></div></section>
<footer>&copy; Hill News</footer></body></html>"""
BLOG_TEXT = [
    "A & B", "First line, second line with a link.", "Unclosed bold paragraph", "Later", "One thing", "Another thing",
    "The end of the story came as everybody had expected it to.",
]


@pytest.fixture(scope="module")
def model():
    layouts = LayoutMaker(SENTENCES)
    return mt.fit([layouts.page() for _ in range(1500)])


def test_blocks_of_awkward_markup():
    cases = {
        None: [], "": [], "plain": ["plain"], "<![odd section]>x<p>y": ["x", "y"], "a<br/>b<hr/>c": ["a b", "c"],
        "<p>one<p>two</div></b></p>three": ["one", "two", "three"], "<ul><li>a<ul><li>b</ul><li>c</ul>": ["a", "b", "c"],
        "<table><tr><td>1<td>2<tr><td>3</table>": ["1", "2", "3"], "<script>x": [], "<!-- a --><i>b</i>c &lt;d&gt;": ["bc <d>"],
    }
    for html, texts in cases.items():
        assert [b.text for b in read_blocks(html)] == texts, html
    deep = "<div class='a'>" * 20_000 + "x" + "</p>" * 20_000 + "<i>y"
    assert [b.text for b in read_blocks(deep)] == ["x", "y"]


def test_viterbi_is_the_best_of_all_labellings():
    draw = np.random.default_rng(1)
    sizes = [0, 5, 1, 3]
    first, scores, moves = np.cumsum([0, *sizes]), draw.normal(size=(9, 2)), draw.normal(size=(2, 2))
    got = mt.viterbi(scores, moves, first)
    for a, n in zip(first, sizes):
        ways = [[way >> k & 1 for k in range(n)] for way in range(2**n)]
        value = lambda w: sum(scores[a + k][w[k]] for k in range(n)) + sum(moves[x][y] for x, y in zip(w, w[1:]))
        assert list(got[a : a + n]) == max(ways, key=value)


def test_articles_of_unseen_pages(spark, model):
    layouts = LayoutMaker(SENTENCES, seed=77)
    pages = [layouts.page() for _ in range(300)]
    rows = [(n, "u", html, "extra") for n, (html, _) in enumerate(pages)]
    rows += [(900, None, BLOG, ""), (901, "u", None, ""), (902, "u", "", ""), (902, "u", "", ""), (None, "u", "<nav><a href='/'>Home</a></nav>", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = mt.main_text(df, model).collect()
    assert len(found) == len(rows)
    texts = {row["page_id"]: row["text"] for row in found}
    assert sum(texts[n] == "\n".join(article) for n, (_, article) in enumerate(pages)) >= 0.95 * len(pages)
    assert texts[900].split("\n") == BLOG_TEXT
    assert texts[901] == texts[902] == texts[None] == ""


def test_learning_from_stored_pages(spark, model):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert mt.main_text(none, mt.learn_main_text(none, training_pages=20)).count() == 0
    pages = spark.createDataFrame([(1, "u", f"<article><p>{s}</p></article>") for s in SENTENCES[:40]], none.schema)
    found = mt.main_text(pages, mt.learn_main_text(pages, training_pages=400)).collect()
    assert sorted(r["text"] for r in found) == sorted(SENTENCES[:40])
