"""Main text of web pages.

A page is read as a flat list of text blocks.  Each block is described by its
number of words, the share of them inside links, the same for its neighbours,
and where it stands.  A small decision tree, trained on the labelled pages
below, tells article text from everything else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

# Elements whose content is never text of the page.
SILENT = "script style noscript template svg math iframe object canvas audio video select button textarea title".split()
# Elements that don't end a text block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class names and ids, that stand for page furniture.
FURNITURE = set("nav footer aside form menu dialog".split())
NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form "
            "menu nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing "
            "sidebar social sponsor sponsored subscribe tags teaser toolbar widget".split())
ARTICLE = {"article", "main"}
WHOLE = {"html", "head", "body", "main"}

# A quote opens a value only right after its equals sign; elsewhere it is a character like any other.
MARKUP = re.compile(
    r"<(?:svg|math)\b(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>/]|/(?!>))*+/>"  # closed in itself
    rf"|<!--.*?(?:-->|\Z)|<({'|'.join(SILENT)})\b(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A stretch of text without block markup inside."""

    text: str
    words: int
    linked: int
    furniture: bool
    article: bool
    label: bool


@dataclass
class Element:
    """An open element; ``named`` says that a class, id or role names it as furniture."""

    tag: str
    parent: Element | None
    furniture: bool
    named: bool
    article: bool
    label: bool
    wraps: bool = False  # holds the page's main element or first article


def _has_furniture_name(attributes: str) -> bool:
    return any(not NAMES.isdisjoint(WORDS.findall("".join(m).lower())) for m in NAMED.findall(attributes))


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    blocks: list[Block] = []
    open_tags: list[Element] = []
    elements: list[Element] = []
    places: list[Element | None] = []  # the element around each block
    articles = mains = 0
    count: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inside = open_tags[-1] if open_tags else None
            places.append(inside)
            blocks.append(Block(text, len(text.split()), linked, False, *((inside.article, inside.label) if inside else (False, False))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text.split())

    for found in MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        silent, end, tag, attributes = found.groups()
        if silent or not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not end
            continue
        close()
        in_link = False
        if tag in VOID:
            continue
        if not end:
            parent = open_tags[-1] if open_tags else None
            in_article = parent is not None and parent.article
            # Names of the whole page or article tell what else is there; an article inside another is a comment.
            whole = tag in WHOLE or tag == "article" and not count["article"]
            element = Element(tag, parent, tag in FURNITURE or tag == "header" and not in_article,
                              not whole and _has_furniture_name(attributes), in_article or tag in ARTICLE,
                              "data-main" in attributes or parent is not None and parent.label)
            if tag == "main" or tag == "article" and not articles and (count["main"] or not mains):
                while parent and not parent.wraps:
                    parent.wraps = True
                    parent = parent.parent
            articles += tag == "article"
            mains += tag == "main"
            open_tags.append(element)
            elements.append(element)
            count[tag] += 1
        elif count[tag]:
            while True:
                last = open_tags.pop().tag
                count[last] -= 1
                if last == tag:
                    break
    add(html[at:])
    close()
    for element in elements:  # parents come first
        element.furniture |= element.named and not element.wraps or element.parent is not None and element.parent.furniture
    for block, place in zip(blocks, places):
        block.furniture = place is not None and place.furniture
    return blocks


def describe_blocks(blocks: list[Block]) -> np.ndarray:
    """One row of numbers for each block: furniture, article, then words and link density of it and its neighbours."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.furniture, b.article) for b in blocks], float).reshape(-1, 2)
    return np.hstack([place, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


# Made-up pages; blocks below an element marked data-main are article text.
LABELLED_PAGES = [
    """<header><a href=/>Daily Planet</a></header><nav><ul><li><a href=/w>World</a><li><a href=/s>Sport</a></ul></nav>
    <div class="ad">Buy two lamps today and get a third one for free in all our shops.</div>
    <article><div data-main><h1>River rises</h1><p>The river rose by two metres overnight and flooded several cellars.</p>
    <p>Nobody was hurt.</p><p>Helpers filled sandbags until the early morning, as the <a href=/m>mayor</a> said.</p></div></article>
    <footer>Copyright Daily Planet. All rights reserved by the publisher and its partners.</footer>""",
    """<div class="menu"><a href=/a>Home</a> | <a href=/b>Archive</a> | <a href=/c>Contact</a></div>
    <div data-main><p>Bake the dough for forty minutes, then let it rest on a rack until it has cooled down completely.</p>
    <p>Serve the bread with salted butter and a few slices of the cheese that you like best.</p></div>
    <div><a href=/1>Ten soups for cold days</a></div><div><a href=/2>How to sharpen a knife</a></div>
    <div class="comments"><p>I tried this on Sunday with my children and all of us loved it very much, thank you.</p></div>""",
    """<main><section data-main><h2>Opening hours</h2><p>Monday.</p><p>Tuesday to Friday.</p><ul><li>Morning</li><li>Evening</li></ul>
    </section></main><aside><p>Our newsletter brings you the best stories of the week every Friday morning.</p></aside>
    <form><p>Please leave your name and address and we will write back to you as soon as we can.</p></form>""",
    """<div>Login</div><div>Print this page</div><div data-main>The committee met on Thursday to discuss the new timetable for
    regional trains, which will come into force in December and adds nine connections.</div><div>Back to top</div><div>Version 2</div>""",
    """<nav><a href=/t>Travel</a></nav><article><div data-main><h1>Nine days on foot across the high moor, with a tent and far too many books</h1>
    <p>We left the village before sunrise, when the only light came from the bakery, and walked along the river until noon.
    The path was dry, the wind came from behind, and nobody spoke much before the first long rest under the old bridge.</p>
    <p>On the second day it rained without a pause, so we stayed in the hut, played cards and read to each other.</p></div>
    <div class="related">Readers of this story also liked our guide to the five most beautiful lakes in the north.</div>
    <div class="comment">Lovely.</div></article>""",
    """<article><div data-main><h1>Links worth reading</h1><p><a href=/x>A long report about glaciers and how they move</a></p>
    <p><b>Short</b></p></div><div class="share">Share this with a friend who may like to read it too</div></article>
    <div class="cookie notice">We use cookies to make this site work and to learn how our visitors use it every day.</div>""",
    """<html class="has-social"><body class="has-sidebar"><div class="page with-sidebar"><article class="post comments-open"><div data-main>
    <h1>New bridge opens</h1><p>The bridge was opened on Monday after three years of work and two long winters.</p></div></article></div>
    <div class="sidebar"><p>Write to us if you would like to see your own story on this page next week.</p></div></body></html>""",
]


@dataclass
class Split:
    """An inner node: rows with ``feature`` up to ``limit`` go to ``low``. Leaves are plain booleans."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Split | bool:
    """A decision tree that picks the split with the least Gini impurity at every node."""
    majority = bool(labels.mean() >= 0.5)
    if depth == 0 or labels.all() or not labels.any():
        return majority
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return majority
    _, feature, limit, low = best
    return Split(feature, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def decide(tree: Split | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.feature] <= tree.limit
    return np.where(low, decide(tree.low, rows), decide(tree.high, rows))


@cache
def block_classifier() -> Split | bool:
    """The tree trained on ``LABELLED_PAGES``."""
    pages = [read_blocks(page) for page in LABELLED_PAGES]
    labels = np.array([b.label for blocks in pages for b in blocks])
    return grow_tree(np.vstack([describe_blocks(blocks) for blocks in pages]), labels)


def main_text(html: str | None) -> str:
    """The article's blocks, one on each line."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    kept = decide(block_classifier(), describe_blocks(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html, ...): page_id, url, text and n_chars.

    The text is empty for null or empty pages and for pages without article
    text.  Markup that breaks off or isn't closed ends with the page.  Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_pages(read_table(spark, data_dir, "pages"))
