"""The main text of web pages, from flat text blocks judged by a small decision tree.

A page is read once and cut into blocks: runs of text between block-level tags. Each block has its
word count, the share of its words inside links, the same two numbers of the blocks before and after
it, and the place its nearest enclosing section has (an article, a menu or the like, or neither). A
decision tree says from these numbers which blocks belong to the article. It is grown from
``LABELLED_BLOCKS``, typical blocks labelled by hand, when a job starts.

White space inside a block becomes one space, character references are decoded, and the chosen blocks
are joined by one space in page order. Pages are handled one by one where they lie; nothing is shuffled.

Defined cases: null or empty pages, and pages without a main text, give an empty text with zero
characters. Markup may be unclosed, wrongly nested or cut off; a tag or comment cut off at the end is
left out. Pages of any length are read whole. Rows may repeat and other columns pass through, but for
columns named like the new ones, which are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowtide.llm.common import replace_columns, text_slices, without
from rowtide.sources.tables import read_table

ARTICLE, OPEN, ASIDE = 1, 0, -1

FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "place")
# Typical blocks, labelled by hand: the features in the order above, then whether the block is main text.
# Links are shares of words; a missing neighbour has zero words.
LABELLED_BLOCKS = [
    # Paragraphs, headings and short lines of an article
    (9, 0, 0, 0, 60, 0, ARTICLE, True),
    (60, 0, 9, 0, 45, 0.1, ARTICLE, True),
    (1, 0, 60, 0, 80, 0, ARTICLE, True),
    (2, 0, 1, 0, 3, 0, ARTICLE, True),
    (120, 0.3, 4, 0, 0, 0, ARTICLE, True),
    (5, 0, 70, 0, 0, 0, ARTICLE, True),
    (6, 1, 80, 0, 50, 0, ARTICLE, True),
    (30, 0.7, 40, 0.1, 35, 0, ARTICLE, True),
    (3, 0, 5, 1, 0, 0, ARTICLE, True),
    (4, 0, 6, 1, 5, 1, ARTICLE, True),
    (2, 1, 90, 0, 40, 0.05, ARTICLE, True),
    (1, 0, 0, 0, 0, 0, ARTICLE, True),
    # Lists of links inside an article
    (5, 1, 6, 1, 4, 1, ARTICLE, False),
    (3, 1, 2, 1, 3, 1, ARTICLE, False),
    (8, 1, 7, 1, 9, 1, ARTICLE, False),
    # Pages that name no sections: long paragraphs with few links, and what stands between them
    (70, 0, 8, 0, 50, 0, OPEN, True),
    (25, 0.1, 60, 0, 40, 0, OPEN, True),
    (45, 0.2, 3, 1, 2, 1, OPEN, True),
    (18, 0, 3, 1, 4, 1, OPEN, True),
    (8, 0, 2, 1, 60, 0, OPEN, True),
    (7, 0, 0, 0, 45, 0.1, OPEN, True),
    (4, 0, 50, 0, 70, 0, OPEN, True),
    (6, 0, 30, 0.1, 20, 0, OPEN, True),
    (12, 0, 40, 0, 0, 0, OPEN, True),
    (30, 0, 0, 0, 0, 0, OPEN, True),
    (3, 0, 0, 0, 0, 0, OPEN, True),
    (2, 0, 40, 0, 55, 0, OPEN, True),
    (1, 1, 2, 1, 1, 1, OPEN, False),
    (3, 1, 0, 0, 4, 1, OPEN, False),
    (5, 1, 60, 0, 4, 1, OPEN, False),
    (2, 1, 1, 1, 60, 0, OPEN, False),
    (4, 1, 0, 0, 80, 0, OPEN, False),
    (3, 1, 70, 0, 50, 0, OPEN, False),
    (30, 0.9, 20, 0.8, 10, 1, OPEN, False),
    (14, 0.6, 50, 0, 3, 1, OPEN, False),
    (5, 0, 3, 1, 2, 1, OPEN, False),
    (4, 0, 2, 1, 0, 0, OPEN, False),
    (6, 0, 5, 0, 3, 1, OPEN, False),
    (3, 0, 4, 0, 0, 0, OPEN, False),
]

# Elements that interrupt a line of text, so that words on both sides stay apart.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose content is never shown as text of the page.
_UNSEEN = set("head script style noscript template svg math iframe object audio video canvas select textarea button datalist".split())
_ASIDE_TAGS = set("nav footer aside form dialog menu".split())
_ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# Parts of class names and ids that mark what surrounds an article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|reply|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar)(?:$|[-_])",
    re.IGNORECASE,
)
# Class names and ids of what holds an article on pages without an element for it.
_ARTICLE_NAMES = re.compile(r"^(?:article|content|entry|main|post|story)(?:[-_](?:body|content|text))?$", re.IGNORECASE)
# Wrappers named after what they hold beside the article, such as "has-sidebar".
_WRAPPER = re.compile(r"^(?:has|with|no|without)[-_]", re.IGNORECASE)
_CUT_TAG = re.compile(r"<(?:[a-zA-Z/?][^<>]*|!(?!--)[^<>]*|!--(?:(?!-->).)*)?\Z", re.DOTALL)


class _Blocks(HTMLParser):
    """Collects (text, words in links, place) of every block with a word in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.parts: list[tuple[str, bool]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, place inside it, whether its text is seen
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.parts).split())
        if text:
            linked = sum(len(t.split()) for t, in_link in self.parts if in_link)
            words = text.count(" ") + 1
            self.blocks.append((text, words, min(linked, words), self._inside()[0]))
        self.parts = []

    def _inside(self) -> tuple[int, bool]:
        return self.open[-1][1:] if self.open else (OPEN, True)

    def _place(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        place = self._inside()[0]
        if place == ASIDE or tag in ("html", "body"):
            return place
        given = {k: v or "" for k, v in attrs}
        names = [n for n in (given.get("class", "") + " " + given.get("id", "")).split() if not _WRAPPER.match(n)]
        if tag in _ASIDE_TAGS or given.get("role") in _ASIDE_ROLES or any(map(_ASIDE_NAMES.search, names)):
            return ASIDE
        if tag == "header" and place == OPEN:
            return ASIDE  # the header of the page, not of an article
        named = tag in ("article", "main") or given.get("role") in ("article", "main") or any(map(_ARTICLE_NAMES.match, names))
        return ARTICLE if named else place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((" ", False))
        if tag == "body":
            self.open = []  # the end tag of the head may be left out
        if tag in _BLOCKS:
            self.end_block()
        if tag == "a":
            self.links += 1
        elif tag != "hr" and (tag in _BLOCKS or tag in _UNSEEN or tag == "span"):
            if tag in ("p", "li", "td", "tr") and self.open and self.open[-1][0] == tag:
                self.open.pop()  # its end tag may be left out
            hidden = any(k == "hidden" for k, _ in attrs)
            self.open.append((tag, self._place(tag, attrs), self._inside()[1] and tag not in _UNSEEN and not hidden))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _UNSEEN:
            self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag == "a":
            self.links = max(self.links - 1, 0)
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self._inside()[1]:
            self.parts.append((data, self.links > 0))


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks and their features, one row for each."""
    reader = _Blocks()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    reader.end_block()
    if not reader.blocks:
        return [], np.zeros((0, len(FEATURES)))
    texts, words, linked, places = zip(*reader.blocks, strict=True)
    own = np.column_stack([words, np.array(linked) / np.array(words)])
    around = np.vstack([np.zeros(2), own, np.zeros(2)])
    return list(texts), np.column_stack([own, around[:-2], around[2:], places])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree that splits by the feature and value leaving the least Gini impurity.

    A node is ``(feature, value, tree up to the value, tree above it)``; a leaf is the label of most rows.
    """
    if labels.all() or not labels.any():
        return bool(labels[0])

    def impurity(side: np.ndarray) -> float:
        return len(side) * side.mean() * (1 - side.mean())

    splits = []
    for feature, column in enumerate(rows.T):
        values = np.unique(column)
        for value in (values[1:] + values[:-1]) / 2:
            below = column <= value
            splits.append((impurity(labels[below]) + impurity(labels[~below]), feature, value))
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, feature, value = min(splits)
    below = rows[:, feature] <= value
    return feature, value, grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


def classify(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, value, below, above = tree
    return np.where(rows[:, feature] <= value, classify(below, rows), classify(above, rows))


def _block_tree() -> tuple | bool:
    """The tree for ``LABELLED_BLOCKS``, which are learned in other places too.

    Nothing in a menu, footer, advert, notice, form or comment is main text, whatever its numbers are,
    and in an article everything is that does not consist of links.
    """
    blocks = list(LABELLED_BLOCKS)
    blocks += [(*block[:-2], ASIDE, False) for block in LABELLED_BLOCKS]
    blocks += [(*block[:-2], ARTICLE, True) for block in LABELLED_BLOCKS if block[1] <= 0.5]
    table = np.array(blocks, dtype=np.float64)
    return grow_tree(table[:, :-1], table[:, -1].astype(bool))


def main_text(html: str | None, tree: tuple | bool) -> str:
    texts, features = text_blocks(html or "")
    return " ".join(t for t, chosen in zip(texts, classify(tree, features), strict=True) if chosen)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars`` in place of the ``html`` column."""
    pages = without(pages, "text", "n_chars") if html.lower() not in ("text", "n_chars") else pages
    tree = _block_tree()
    kept = [f for f in pages.schema.fields if f.name.lower() not in (html.lower(), "text", "n_chars")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    dropped = set(pages.columns) - {f.name for f in kept}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            texts = [main_text(page, tree) for page in batch.column(html).to_pylist()]
            yield replace_columns(batch, dropped, {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
