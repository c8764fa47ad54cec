"""Tests for main text extraction. All pages and hosts are synthetic."""

import random

import pytest

from benefold.llm import alignment
from benefold.llm.alignment import longest_common_subsequence
from benefold.llm.page_differencing import extract_main_text, extract_article_text
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import generate_prose, with_clashing_columns
from tests.support import assert_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def reference_lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for value in a:
        prev_row = row.copy()
        for i, other in enumerate(b):
            row[i + 1] = (
                prev_row[i] + 1 if value == other else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def test_alignment_is_longest_common_subsequence(monkeypatch):
    monkeypatch.setattr(alignment, "_COLUMNS_AT_ONCE", 7)
    rng = random.Random(0)
    for _ in range(300):
        a, b = (
            rng.choices(range(rng.randint(1, 6)), k=rng.randint(0, 25))
            for _ in range(2)
        )
        indices, b_iter = longest_common_subsequence(a, b), iter(b)
        assert indices == sorted(set(indices)) and all(a[i] in b_iter for i in indices)
        assert len(indices) == reference_lcs_length(a, b)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text & 1 < 2", "just text & 1 < 2"),
        ("<p>a&amp;b &lt;i&gt;&#233;<b>bo</b>ld\n\tx<br>y<p>z", "a&b <i>ébold x y z"),
        (
            '<title>T</title><script>var t="</p>";</script><!-- <p>c --><p title="a>b">x',
            "x",
        ),
        ("<p>cut <a href='", "cut"),
        (f"<p>&#{'9' * 5000};", "�"),
        (
            "<div><p>Intro<ul><li>A far longer item</ul></div><div id=x><p>Else</div>",
            "Intro A far longer item",
        ),
        (
            "<div><p>The story</div><article>One</article><article>Another</article>",
            "The story",
        ),
        ("<main><p>Short</main><div><p>A much longer remark</div>", "Short"),
        (
            "<table><tr><td>Links<td>One line<br>and another</table>",
            "One line and another",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<header><h1>Site</h1></header><nav><ul><li>A<li>B</ul></nav><div class=cookieNotice>C"
            "</div><div class='has-sidebar'><article><header><h1>Title</h1></header><p>Body<span "
            "hidden>H</span><div class=ad>D</div><form>E</form><ul><li>Item</ul></article><aside>F"
            "</aside></div><div id=x7><p>A long comment by a reader</p></div><footer>G</footer>",
            "Title Body Item",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About this site</a></div><h1>Title</h1><div><div "
            "class=t><p>First part<p>of the story</div><div class=u><p>Teaser</div><div class=t><p>"
            "The end</div></div>",
            "Title First part of the story The end",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_text_from_markup(page, text):
    assert extract_article_text(page) == text


def render_page(section, *lines):
    body = f"<p>Subscribe to {section}!".join(f"<p>{line}" for line in lines)
    return f"<p>Welcome to {section}{body}<p>All rights reserved"


def test_removes_boilerplate_shared_with_nearest_page(spark):
    long_lines = [generate_prose(seed, 20) for seed in range(3000)]
    cases = [
        ("http://a.example/news/1", render_page("news", "One", "Two"), "One Two"),
        (
            "https://A.example:443/news/1?ref=x#top",
            render_page("news", "One", "Two"),
            "One Two",
        ),
        (
            "http://a.example/news/2",
            render_page("news", "All rights reserved", "Four"),
            "All rights reserved Four",
        ),
        ("http://a.example/shop/10", render_page("shop", "Five", "Six"), "Five Six"),
        (
            "http://a.example/shop/20",
            render_page("shop", "Seven", "Eight"),
            "Seven Eight",
        ),
        (
            "http://a.example/shop/21",
            render_page("shop", "Seven", "Eight"),
            "Seven Eight",
        ),
        ("http://a.example/shop/30", render_page("shop", "Nine", "Ten"), "Nine Ten"),
        (
            "http://b.example/alone",
            render_page("shop", "Own"),
            "Welcome to shop Own All rights reserved",
        ),
        (
            "http://c.example/1",
            "<article><p>A<p>Quoted<div>Share</div></article>",
            "A Quoted",
        ),
        (
            "http://c.example/2",
            "<article><p>B<p>Quoted<div>Share</div></article>",
            "B Quoted",
        ),
        (
            "http://d.example/1",
            render_page("d", "<p>".join(long_lines)),
            " ".join(long_lines),
        ),
        ("http://d.example/2", None, ""),
        ("http://d.example/3", "", ""),
        *(
            (f"http://f.example/{n}", f"<article><p>S{n}<p>Follow us", f"S{n}")
            for n in range(4)
        ),
        (None, "<p>No address", "No address"),
        (None, "<p>No address", "No address"),
        *(
            (f"http://d.example/hot/{n % 3}", render_page("d", f"N{n}"), f"N{n}")
            for n in range(3)
        ),
        *(
            (f"http://e.example/{n}", render_page("e", f"Story {n}"), f"Story {n}")
            for n in range(150)
        ),
    ]
    pages_df = literal_table(
        spark, [(None, url, html) for url, html, _ in cases], PAGE_SCHEMA
    )
    pages_df = with_clashing_columns(pages_df).selectExpr("*", "1 AS text", "2 AS host")
    result_df = extract_main_text(pages_df).select("url", "text", "host")
    assert_rows(result_df, [(url, text, 2) for url, _, text in cases])


def test_empty_table(spark):
    assert extract_main_text(literal_table(spark, [], PAGE_SCHEMA)).collect() == []
