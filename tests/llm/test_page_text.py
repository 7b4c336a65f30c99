"""Main text of made-up web pages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskloop.llm.page_text import PageLines, page_texts, shared_lines, with_page_text

from tests.llm.conftest import sentence


def _text(html, kind="article"):
    page = PageLines(html)
    return [line for line, k in zip(page.lines, page.kinds) if k == kind]


@pytest.mark.parametrize("around, inside", [
    ("<nav><ul><li>Home</ul></nav>", ""), ("<header>Site</header>", "<header><h2>Sub</h2></header>"),
    ("<div class='cookie-notice'><p>We use cookies</div>", ""), ("<aside>Links</aside>", "<aside>Read also</aside>"),
    ("<script>var t='</p><article>x';</script>", "<style>p{}</style>"), ("<form><p>Name<input></form>", "<form>Mail</form>"),
    ("<section id=comments><article>First!</article></section>", "<div class=ad>Buy</div>"), ("<nav><ul><li>Never closed", ""),
    ("<!-- <article>old</article> -->", "<ul class='reader-comments'><li>Nice</li></ul>")])
def test_only_the_article_is_left(around, inside):
    html = f"<html><head><title>T</title></head><body>{around}<article><h1>A &amp; B</h1>{inside}<p><b>One\n two<br>three<p>Four<i>teen</i></article><footer>&copy; us"
    sub = ["Sub"] if "Sub" in inside else []
    assert _text(html) == ["A & B", *sub, "One two three", "Fourteen"]


def test_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (rng.integers(0, rng.integers(1, 9), rng.integers(0, 30)) for _ in range(2))
        at_a, at_b = shared_lines(a, b)
        assert (a[at_a] == b[at_b]).all() and (np.diff(at_a) > 0).all() and (np.diff(at_b) > 0).all()
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert len(at_a) == table[-1, -1]


def test_neighbours_show_the_template_where_markup_does_not(spark):
    rng = random.Random(6)
    # Made-up pages of plain boxes: two sites with templates of their own, and one page alone on its host.
    rows, want = [], {}
    for i in range(600):
        site = "ab"[i % 2]
        body = [sentence(rng, 9) for _ in range(rng.randint(1, 4))]
        lines = [f"Site {site}", "Start", "News", *body[:1], "Read more", *body[1:], f"All about {site}"]
        rows.append((i, f"http://{site}.example/x/{i}", "".join(f"<div>{line}</div>" for line in lines)))
        want[i] = "\n".join(body)
    rows.append((600, "http://c.example/", "<div>Alone</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.page_text for r in with_page_text(pages).collect()} == want | {600: "Alone"}


def test_copies_of_an_article_stay(spark):
    html = "<div>Menu</div><article><p>The same story</p></article>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", html) for i in range(5)], "page_id long, url string, html string")
    assert {r.page_text for r in with_page_text(pages).collect()} == {"The same story"}


def test_odd_pages(spark, tmp_path):
    rows = [(1, None, "<p>a</p>", 1), (1, None, "<p>a</p>", 1), (None, "http://[broken", "<p>b &nbsp; c", 2), (3, "", None, None),
            (4, "http://a/", "", 1), (5, "x", "<" * 2000 + "&#0;&#xFFFFFF;&am", 1), (6, "http://b/", "<p>" * 3000 + "deep", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row long")
    found = with_page_text(pages)
    assert found.columns == ["page_id", "url", "row", "page_text"] and found.count() == len(rows)
    assert {r.page_text for r in found.where("page_id is null or page_id != 5").collect()} == {"a", "b c", "", "deep"}
    assert with_page_text(pages.limit(0)).count() == 0
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert page_texts(spark, str(tmp_path)).where(F.col("n_chars") == F.length("text")).count() == len(rows)
