"""Main-text extraction on invented pages and on the smallest page table."""

import html
import os
import re

import pytest

from salesflow.llm import main_text

PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
<div class="cookie notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>&#33;
 line<p>Second<div class="ad">Buy this</div><p>Third.</p></article><aside class=sidebar><p>Other news</p></aside>
<section class="comments"><p>I like it.</p></section><form><input><button>Send</button></form><footer>&copy; us</footer>"""


@pytest.fixture(scope="module")
def labeller():
    return main_text.fit_labeller()


def test_pages(spark, labeller):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE), (None, "u", "<p"), (4, "u", "<nav>a</nav>" * 3000)],
                                  "page_id long, url string, html string")
    rows = sorted((r.page_id or 0, r.text, r.n_chars) for r in main_text.extract_main_text(pages, labeller).collect())
    text = "A & B First bold! line Second Third."
    assert rows[1:3] == [(1, text, len(text))] * 2 and rows[3:5] == [(2, "", 0), (3, "", 0)] and len(rows) == 6
    assert main_text.extract_main_text(pages.limit(0), labeller).count() == 0


@pytest.mark.parametrize("html_text,text", [
    ("<p>One <svg/> two</p><p>Three is here.</p>", "One two Three is here."),
    ("<p>One<svg><title>no</title></svg> two</p><p>Three is here.</p>", "One two Three is here."),
    ("<title-card>First one.</title-card><p>Second <select-box>two</select-box> words.</p>", "First one. Second two words."),
    (f'<p class="{" ".join(f"c{i}" for i in range(20))}">Text of a long class list.</p><div class="{"x " * 20}sidebar comments"><p>Other news</p></div>',
     "Text of a long class list.")])
def test_tags_that_hide_nothing(spark, labeller, html_text, text):
    page = PAGE.replace(PAGE[PAGE.index("<h1>"):PAGE.index("</article>")], html_text)
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, labeller).first().text
    assert re.sub(r"\s+", " ", found) == text


def test_articles_of_a_table(spark, labeller, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, labeller).collect()}
    for r in pages.collect():
        body = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        plain = html.unescape(re.sub(r"</?(?:b|a|i)\b[^>]*>", "", body) and re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", body)))
        assert found[r.page_id] == " ".join(plain.split())
