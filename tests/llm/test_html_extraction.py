"""Main-text extraction. All pages here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from brainframe.llm import html_extraction
from brainframe.llm.html_blocks import labelled_pages, read_blocks


@pytest.fixture(scope="module")
def field():
    return html_extraction.trained_field()


def test_unseen_layouts(field):
    pages = labelled_pages(200, seed=50)
    right = [a == b for blocks, labels in pages for a, b in zip(field.decode(blocks), labels, strict=True)]
    assert np.mean(right) >= 0.99


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a> The Daily Page</header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you.</div><!-- no text -->
<article><h1>A  title &amp; more</h1><p>First&nbsp;paragraph with <b>bold</b>
and <a href="/x">a link</a> inside.<p>Second<br>paragraph, not closed
<div class="ad">Buy our wonderful things today, they are cheap.</div><blockquote>Caf&eacute; &lt;quoted&gt;</blockquote></article>
<section class="comments"><p>Great text, thank you for writing it!</p></section>
<form><label>Your name</label><input><button>Send</button></form>
<aside class="sidebar"><p>Read this as well.</p></aside><footer>&copy; 2020 The Daily Page</footer>"""


def test_whole_page(field):
    assert html_extraction.page_text(PAGE, field) == "\n".join([
        "A title & more", "First paragraph with bold and a link inside.", "Second paragraph, not closed", "Café <quoted>"])


def test_head_without_end_and_formulas():
    page = """<head><meta charset="utf-8"><title>T</title><noscript><img src="x">no</noscript><style>p{}</style>
<p>First.<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math> holds."""
    assert [b.text for b in read_blocks(page)] == ["First.", "So x=2 holds."]
    assert [b.text for b in read_blocks("<head><title>T</title>Bare text")] == ["Bare text"]


def test_decoding_equals_the_best_of_all_sequences(field):
    blocks = read_blocks(PAGE)[:10]
    scores = np.array(field.scores(blocks))
    best = max(range(2 ** len(blocks)), key=lambda n: sum(
        scores[i, n >> i & 1] + (field.moves[n >> i - 1 & 1, n >> i & 1] if i else 0) for i in range(len(blocks))))
    assert field.decode(blocks) == [bool(best >> i & 1) for i in range(len(blocks))]


def test_marginals_equal_the_sum_over_all_sequences():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    single, pair, total = np.zeros((5, 2)), np.zeros((2, 2)), 0.0
    for n in range(32):
        labels = [n >> i & 1 for i in range(5)]
        weight = np.exp(scores[range(5), labels].sum() + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
        total += weight
        single[range(5), labels] += weight
        np.add.at(pair, (labels[:-1], labels[1:]), weight)
    got = html_extraction._marginals(scores, moves)
    assert np.allclose(got[0], single / total) and np.allclose(got[1], pair / total)


def test_odd_rows(spark, field):
    pages = [None, "", "   ", "<p>", "plain text without markup in one long line of words.", "<article><p>cut off here <b",
             "<article>" + "<p>One of many paragraphs of text.</p>" * 5000 + "</article>", "<div>" * 3000 + "deep" + "</div>" * 3000]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = [r["t"] for r in table.select(html_extraction.main_text(table.html).alias("t")).collect()]
    assert found[:4] == ["", "", "", ""]
    assert found[5].startswith("cut off here")
    assert found[6].count("\n") == 4999
    assert table.limit(0).select(html_extraction.main_text(table.html)).count() == 0


def test_breaks_and_self_closed_pictures():
    page = '<p>super<wbr>cali <svg/>after, <svg><path d="x"/><title>hidden</title></svg>end <math><mi>x</mi><none/></math><b/>bold</p>'
    assert [b.text for b in read_blocks(page)] == ["supercali after, end xbold"]
