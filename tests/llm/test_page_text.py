"""Visible text of small pages, written out by hand."""

from __future__ import annotations

import random
import re
import time

import pytest

from quotebook.llm.page_text import page_texts, render


def test_blocks_and_visibility():
    assert render("<title>T</title><style>p{}</style><script>var t='</p>';</script><p>One<p>two &amp; <b>three</b>&nbsp;!<!-- no -->") \
        == "One\n\ntwo & three\xa0!"
    assert render("<div>a</div><div>b<br>c</div>d") == "a\nb\nc\nd"
    assert render("<div hidden>a<div>b</div></div><p style='display: none'>c</p><input type=hidden value=x>d") == "d"
    assert render("a <i> b</i>  c\n d") == "a b c d"
    assert render("<pre> x\n\n  y</pre>z") == " x\n\n  y\n\nz"
    assert render("<img alt='a > b'><p title=\"</p>\">t") == "a > b\n\nt"
    assert render("") == "" and render("<") == "<" and render("1 < 2") == "1 < 2"


def test_head_ends_without_its_tags():
    assert render("<html><head><title>T</title><h1>Hi</h1><p>text") == "Hi\n\ntext"
    assert render("<head><meta name=a><style>p{}</style>\n <script>x</script> Hello <b>you</b>") == "Hello you"
    assert render("<head><head><title>T</title></head><p>text") == "text"
    assert render("<div hidden><head>a<p>b</div>c") == "c"


def test_lists():
    assert render("<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol><li>e</ul>f") == "- a\n- b\n  3. c\n  4. d\n- e\n\nf"


def test_tables():
    page = "<table><tr><th>Name<th>n</tr><tr><td>long name<td>1<tr><td>x</td><td>2<br>3</td></table>after"
    assert render(page) == "Name       n\nlong name  1\nx          2\n           3\n\nafter"
    nested = "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>"
    assert render(nested) == "a     e\n\nb  c\n\nd"


def test_nothing_visible_is_lost():
    rng = random.Random(3)
    tags = ["p", "div", "li", "ul", "ol", "td", "tr", "table", "b", "pre", "h1", "dd", "th", "tbody", "option", "body"]
    for _ in range(3000):
        parts = [rng.choice([f"<{t}>", f"</{t}>", f"w{i} "]) for i in range(40) for t in [rng.choice(tags)]]
        page = "".join(parts)
        assert sorted(re.findall(r"w\d+", render(page))) == sorted(re.findall(r"w\d+", page)), page
    assert render("<b>" * 50_000 + "x" + "</i>" * 50_000) == "x"


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, None, "<p>a"), (2, "u", None), (3, "u", "")], "page_id long, text string, html string")
    found = page_texts(pages, ["page_id", "text"])
    assert {(r.row.page_id, r.row.text, r.text) for r in found.collect()} == {(1, None, "a"), (2, "u", None), (3, "u", "")}
    assert page_texts(pages.limit(0), ["page_id"]).count() == 0


@pytest.mark.parametrize("start", ["<a ", "<!", '<a b="', "<a<a", '<a b=">" '])
def test_tags_that_never_end_cost_no_more_than_text(start):
    began = time.process_time()
    assert render(start * 100_000).startswith("<")
    assert time.process_time() - began < 5
