"""Main text of small made-up pages."""

import re

import pytest

from outbreak_lens.llm.main_text import extract_main_text, main_text, settle
from tests.conftest import sf_dir

LONG = "This is the story of a town that was on the river, and of the people who had to be there when it rose. " * 3


def test_named_article():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=x>Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy the best of it.</div>
    <article><header><h1>A  title</h1></header><p><b>One &amp; two&nbsp;three<br>four<p>Xyzzy.<p class="notice">Mind the gap.<p>{LONG}</p>
    <ul><li>a<li>b <a href=y>c</a> d e f</ul><div class="comments"><p>{LONG}</p></div><form>Name</form></article>
    <aside>{LONG}</aside><footer>&copy; it</footer>"""
    assert main_text(page).split("\n\n") == ["A title", "One & two three four", "Xyzzy.", LONG.strip(), "a", "b c d e f"]


def test_rules_without_article():
    page = f"<body><div><a href=1>Home</a> <a href=2>About us</a></div><p>Short.</p><p>{LONG}</p><p>Next.</p><p>{LONG}</p><div><a>Tags of it</a></div>"
    assert main_text(page).split("\n\n") == [LONG.strip(), "Next.", LONG.strip()]


@pytest.mark.parametrize("page,expected", [
    (f"<div class='page with-sidebar'><article><p>{LONG}</p><p>Short.</p></article><div class='sidebar'>{LONG}</div></div>", [LONG, "Short."]),
    (f"<nav><a href=x>Menu</a></nav><div id='search-results'><h1>Title</h1><p>{LONG}</p></div>", ["Title", LONG]),
    (f"<form action=x><main><p>{LONG}</p><input></main></form>", [LONG]),
    (f"<article><p>{LONG}</p><p><a href=x>{LONG}</a></p><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></article>", [LONG, LONG]),
    (f"<article><p>Short.</p></article><div class='comments'><article>{LONG * 4}</article></div>", ["Short."]),
    (f"<article><p>Short.</p><div class='newsletter'>{LONG * 4}</div></article>", ["Short."])])
def test_layouts(page, expected):
    assert main_text(f"<body>{page}").split("\n\n") == [text.strip() for text in expected]


def test_text_with_few_function_words_goes_with_its_neighbours():
    names = "Anna Berg, Carl Dahl, Eva Falk, Georg Holm, Ida Jung, Karl Lind, Maria Nord, Olaf Palm. " * 2
    menu = "<div><a href=1>Home</a> <a href=2>About us</a></div>"
    assert main_text(f"<body>{menu}<p>{LONG}</p><p>{names}</p><p>{LONG}</p>{menu}").split("\n\n") == [LONG.strip(), names.strip(), LONG.strip()]
    assert main_text(f"<body>{menu}<p>{LONG}</p>{menu}<p>{names}</p>{menu}") == LONG.strip()
    assert main_text(f"<body>{menu}<p>{names}</p>{menu}") == names.strip()


def test_given_pages_without_article_tags(spark):
    pages = [r.html for r in spark.read.parquet(f"{sf_dir('sf0.01')}/pages.parquet").select("html").collect() if r.html]
    whole = [main_text(html) for html in pages]
    bare = [main_text(re.sub(r"</?article\b[^>]*>", "", html)) for html in pages]
    assert sum(map(len, bare)) >= 0.97 * sum(map(len, whole))
    assert all(set(b.split("\n\n")) <= {"", *w.split("\n\n")} for b, w in zip(bare, whole))


def test_undecided_blocks_take_the_nearest_label():
    assert settle([None, True, None, None, False, None, None]) == [True, True, True, False, False, False, False]
    assert settle([None, None]) == [False, False] and settle([]) == []


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain"), (4, "u", "<article><p>cut off &am"), (4, "u", "<article>x</arti"),
            (5, "u", "<article>" + "<div>" * 3000 + "deep"), (None, "u", "<article>" + "long " * 60000)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = [r.text for r in extract_main_text(pages.coalesce(1)).collect()]
    assert got == ["", "", "", "cut off &am", "x", "deep", ("long " * 60000).strip()]
    assert extract_main_text(pages.limit(0)).collect() == []
