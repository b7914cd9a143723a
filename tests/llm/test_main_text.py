"""Main text of pages: whole pages made up for the tests, odd markup, and the articles of stored pages."""

import html
import re

import numpy as np
import pytest

from rowtide.llm import main_text

TREE = main_text._block_tree()
LONG = "These words tell a story that goes on for quite a while, as the texts of articles do."
AROUND = (
    "<nav><ul><li><a href=/>Home</a><li><a href=/n>News of the day</a></ul></nav>",
    f"<div class='cookie-notice'>{LONG} <a href=/c>Accept</a></div>",
    f"<div class='ad'>{LONG}</div>",
    f"<aside><p>{LONG}</p></aside>",
    f"<form><label>{LONG}</label><input><button>Go</button></form>",
    f"<section id='comments'><article class='comment'><p>{LONG}</p></article></section>",
    f"<footer>&copy; {LONG}</footer>",
    f"<script>var t = '</p>{LONG}';</script><style>p {{}}</style><!-- {LONG} -->",
)


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<main>{}</main>", "<div class='has-ads post'>{}</div>", "<div>{}</div>"])
def test_only_the_article_is_kept(holder):
    inner = f"<h1>A head<b>line</b> of five words</h1><p>{LONG}<p>{LONG} Once more &amp;\n again.<br>New   line.</p>"
    page = "<html><head><title>No</title><body class='has-sidebar'>" + "".join(AROUND[:4]) + holder.format(inner) + "".join(AROUND[4:])
    assert main_text.main_text(page, TREE) == f"A headline of five words {LONG} {LONG} Once more & again. New line."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("<", ""), ("a < b", "a < b"), ("<article>a<br/>b</article><foo", "a b"), ("<article>a &lt; &#x41;<!-- cut", "a < A"),
    ("<article><p>a</div></b><p>b</p></p>c</article>", "a b c"), ("<article>" + "<div>" * 3000 + "deep", "deep"),
    ("<article><p>x</p></article><article hidden>y</article>", "x"), ("<article>" + "<p>word</p>" * 50_000, " ".join(["word"] * 50_000)),
])
def test_odd_markup(page, text):
    assert main_text.main_text(page, TREE) == text


def test_the_tree_learns_its_table():
    table = np.array(main_text.LABELLED_BLOCKS, dtype=float)
    assert (main_text.classify(TREE, table[:, :-1]) == table[:, -1]).all()
    assert main_text.grow_tree(np.zeros((2, 1)), np.array([True, False])) is True


def test_rows_columns_and_stored_pages(spark, data_root):
    rows = spark.createDataFrame([(1, "<article>a  b", "x"), (1, None, "x"), (None, "<article>a  b", None)], "page_id int, html string, TEXT string")
    found = main_text.extract_main_text(rows)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert {tuple(r) for r in found.collect()} == {(1, "a b", 3), (1, "", 0), (None, "a b", 3)}
    assert main_text.extract_main_text(rows.limit(0)).count() == 0
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in main_text.page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"(?s)<article>(.*)</article>", pages[row.page_id]).group(1)
        bare = re.sub(r"<[^>]*>", "", re.sub(r"</?(?:p|br|h1)>", " ", article))
        assert row.text == " ".join(html.unescape(bare).split()) and row.n_chars == len(row.text)
