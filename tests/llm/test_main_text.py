"""Main text of small made-up pages and of the test pages."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from listlens.llm.main_text import extract_main_text, extract_text

LONG = "It was a long day, and the text went on. There was much to say about it, so it did."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<p>", ""), ("no markup at all, just text.", "no markup at all, just text."),
    (f"<article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three<i>four</i></article><footer>x</footer>", "A & B\n\nOne two\n\nThreefour"),
    (f"<nav><a>Home</a></nav><div class='ad'>Buy it now.</div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div><aside>{LONG}</aside>",
     f"Title\n\n{LONG}\n\n{LONG}"),
    (f"<script>if (a < b) x('</p>')</script><style>p > b {{}}</style><main><p>{LONG}</p><form>Name <input></form></main>", LONG),
    (f"<article><p>{LONG}</p><section id='comments'><p>{LONG}</p></section></article>", LONG),
    (f"<article><p>{LONG}<!-- <p>no</p> --></p><ul><li>one<li>two</ul></article><p>{LONG}", f"{LONG}\n\none\n\ntwo"),
    (f"<header>Site</header><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul><p>{LONG}</p><div class=cookie-notice>{LONG}</div>", LONG),
    ("<article><p title='a > b'>5 &lt; 6 &eacute;&#233;</p></article>", "5 < 6 éé"),
    (f"<nav>Home</nav><div class='content with-sidebar'><article><h1>A</h1><p>{LONG}</p></article><aside>{LONG}</aside></div><p>Imprint</p>", f"A\n\n{LONG}"),
    (f"<div><h1>A</h1><p>{LONG}</p><p>{LONG}</p></div><article><a href=/b>More</a><p>Read this too.</p></article>", f"A\n\n{LONG}\n\n{LONG}"),
    (f"<p title=it's>{LONG}</p>", LONG),
    (f"<article><p>{LONG}</p><ul><li><a href=/b>A source</a></li></ul></article>", f"{LONG}\n\nA source"),
    (f"<h2>A</h2><p>{LONG}</p><ul><li>one<li>two</ul>", f"A\n\n{LONG}\n\none\n\ntwo"),
    (f"<head><title>x</title><body><template><p>{LONG}</p></template><p>{LONG}</p><div id=comments><p>{LONG * 9}</p></div>", LONG),
])
def test_small_pages(page, text):
    assert extract_text(page) == text


def test_articles_of_the_test_pages(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet"))
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(found) == pages.count()
    for page in pages.collect():
        article = re.search("<article>(.*?)(</article>|$)", page.html, re.DOTALL)[1]
        # The articles hold headings, paragraphs, bold text and line breaks only.
        plain = [re.sub(r"\s+", " ", html.unescape(re.sub("<[^>]*>", " ", x))).strip() for x in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id].text == "\n\n".join(x for x in plain if x)
        assert found[page.page_id].n_chars == len(found[page.page_id].text)


def test_deep_nesting_takes_no_longer():
    start = time.process_time()
    assert extract_text("<div>" * 16_000 + LONG) == LONG
    assert extract_text("<b><div class=ad>" * 8_000 + "</b></i>" * 8_000 + LONG) == LONG
    assert time.process_time() - start < 2


def test_missing_values_and_empty_table(spark):
    rows = [(1, None, None, "x"), (None, "u", f"<p>{LONG}</p>", "y"), (1, None, "<p>" * 50_000, "z")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.url, r.text, r.n_chars) for r in found if r.url) == [(0, "u", LONG, len(LONG))]
    assert [r.text for r in found if not r.url] == ["", ""]
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).collect() == []
