"""Main text of made-up pages and of the given ones."""

import html
import os
import re

from tessera.llm import site_tree

SCHEMA = "page_id long, url string, html string, main_text string"


def texts(spark, pages):
    rows = [(i, *p, "x") for i, p in enumerate(pages)]
    found = site_tree.extract_text(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "html", "main_text"]
    return [r.main_text for r in found.orderBy("page_id").collect()]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class="home">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie-notice">Cookies?</div>
<form action=/find>Find <input name=q><button>Go</button></form>
<div class="page"><article><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>
 part<br>goes&nbsp;on<p>Sec<wbr>ond, {}.<script>var t = "</p>";</script><ul><li>one<li>two</ul>
<div class="ad">Buy!</div><aside>Aside</aside><table><tr><td>c1<td>c2</table><section class="comments"><p>Reader says</p></section>
</article><aside class="sidebar"><p>More</p></aside></div><footer>&copy; Site</footer></body></html>"""


def test_parts_of_a_page(spark):
    want = "Title & more\nFirst bold part goes on\nSecond, {}.\none\ntwo\nc1\nc2"
    pages = [("http://a.example/1", PAGE.format("x")), ("http://A.example/2", PAGE.format("x")),
             ("no host", PAGE.format("y")), (None, None), ("http://b.example", ""), (None, "bare <text"),
             ("http://c.example", "<p>cut &am</p><p>off &copy")]
    assert texts(spark, pages) == [want.format("x"), want.format("x"), want.format("y"), "", "", "bare <text",
                                   "cut &am\noff ©"]
    assert site_tree.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unmarked_branches_are_told_apart_by_variety(spark):
    page = "<body><div class=x1>Welcome to our site</div><div class=x2><p>Story number {0} is told</p><p>{0}</p></div></body>"
    got = texts(spark, [(f"http://a.example/{i}", page.format(i)) for i in range(12)])
    assert got == [f"Story number {i} is told\n{i}" for i in range(12)]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class=x1>Welcome to our site</div><div class=x2><p>Story number {0} is told</p></div></body>"
    urls = [(f"http://a.example/{i}", page.format(max(i, 20))) for i in range(30)]
    got = texts(spark, urls + [("http://b.example/1", page.format("b")), ("http://b.example/2", page.format("b"))])
    assert got == [f"Story number {max(i, 20)} is told" for i in range(30)] + ["Welcome to our site\nStory number b is told"] * 2


def test_pages_carry_only_their_own_cut_branches(spark):
    page = ("<body><div class=x1>Welcome</div><div id=part-{1}>Welcome too</div><div id=comment-{0}>Reader {0}</div>"
            "<div class=x2>Story {0}</div></body>")
    pages = [(i, f"http://a.example/{i}", page.format(i, i // 2), None) for i in range(60)]
    lists = site_tree.cut_branches(spark.createDataFrame(pages, SCHEMA)).collect()
    assert [len(r.cut) for r in lists] == [2] * 60
    assert texts(spark, [p[1:3] for p in pages]) == [f"Story {i}" for i in range(60)]


def test_given_pages(spark, data_root):
    rows = site_tree.main_text_from_tables(spark, os.path.join(data_root, "odd")).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet")).collect()}
    for r in rows:
        inner = re.search("<article>(.*?)(</article>|$)", pages[r.page_id] or "", re.S)
        parts = re.split("</?(?:p|h1)>", inner[1]) if inner else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
    assert len(rows) == len(pages)
