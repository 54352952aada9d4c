"""The main text of web pages: flat text blocks that a decision tree keeps or drops.

A page is read as a flat list of text blocks. Each is described by where it stands, its number
of words and the share of them in links, and the same two figures of the blocks before and
after it, as menus come among menus and paragraphs among paragraphs. A decision tree trained
on a small labelled table decides which blocks are the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, send_small_batches

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul
""".split())
# Elements whose text no reader sees on the page, or only in a control.
HIDDEN_TAGS = frozenset("""
button canvas datalist iframe math noscript object option script select style svg template textarea title
""".split())
# Elements whose text is not the article's.
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in the class, id or role of elements whose text is not the article's.
ASIDE_NAMES = frozenset("""
ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr
legal login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo
promoted promotion recommended related replies reply respond search share sharing sidebar signup skip
social sponsor sponsored subscribe subscription teaser toolbar widget
""".split())
# The same, but inside an article these are its own heading.
HEADER_NAMES = frozenset("header masthead".split())
# Elements that end where the next of their kind starts.
SIBLING_TAGS = frozenset("dd dt li p td th tr".split())

#: Where a block stands.
HIDDEN, ASIDE, BESIDE_ARTICLE, PLAIN, ARTICLE = range(-2, 3)
TREE_DEPTH = 5

# Blocks of 14 typical pages as (place, words, words in links, whether they are main text).
# Pages in which no element is marked as the article have plain blocks.
LABELLED_PAGES = [
    [(ASIDE, 1, 1, 0), (ASIDE, 1, 1, 0), (ASIDE, 2, 2, 0), (ASIDE, 9, 0, 0), (ARTICLE, 8, 0, 1),
     (ARTICLE, 60, 0, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 90, 3, 1), (ARTICLE, 1, 0, 1), (ASIDE, 12, 0, 0)],
    [(BESIDE_ARTICLE, 5, 0, 0), (BESIDE_ARTICLE, 30, 2, 0), (ARTICLE, 3, 0, 1), (ARTICLE, 4, 4, 1),
     (ARTICLE, 25, 25, 1), (ASIDE, 70, 0, 0), (ARTICLE, 200, 9, 1), (BESIDE_ARTICLE, 80, 0, 0)],
    [(ARTICLE, 1, 0, 1), (ASIDE, 45, 0, 0), (ASIDE, 120, 1, 0), (ASIDE, 6, 1, 0)],
    [(PLAIN, 1, 1, 0), (PLAIN, 1, 1, 0), (PLAIN, 2, 2, 0), (PLAIN, 7, 0, 1), (PLAIN, 55, 2, 1),
     (PLAIN, 80, 0, 1), (PLAIN, 4, 0, 1), (PLAIN, 35, 0, 1), (PLAIN, 3, 3, 0), (PLAIN, 2, 2, 0)],
    [(PLAIN, 12, 12, 0), (PLAIN, 6, 6, 0), (PLAIN, 5, 0, 1), (PLAIN, 22, 0, 1), (PLAIN, 3, 0, 1),
     (PLAIN, 18, 1, 1), (PLAIN, 40, 4, 1), (PLAIN, 9, 8, 0), (PLAIN, 5, 1, 0)],
    [(PLAIN, 4, 4, 0), (PLAIN, 3, 0, 0), (PLAIN, 2, 2, 0), (PLAIN, 4, 0, 0), (PLAIN, 3, 3, 0),
     (PLAIN, 65, 0, 1), (PLAIN, 30, 1, 1), (PLAIN, 20, 18, 0), (PLAIN, 6, 0, 0), (PLAIN, 2, 2, 0)],
    [(PLAIN, 28, 0, 1)],
    [(ASIDE, 1, 1, 0), (ARTICLE, 3, 0, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 6, 6, 1), (ARTICLE, 1, 0, 1),
     (ARTICLE, 2, 2, 1), (ARTICLE, 3, 3, 1), (ASIDE, 2, 2, 0), (ASIDE, 40, 0, 0), (ASIDE, 35, 1, 0)],
    [(ASIDE, 2, 2, 0), (ARTICLE, 5, 0, 1), (ASIDE, 1, 1, 0), (ARTICLE, 4, 0, 1), (ASIDE, 3, 3, 0),
     (ARTICLE, 2, 1, 1), (ASIDE, 2, 2, 0), (BESIDE_ARTICLE, 90, 0, 0), (BESIDE_ARTICLE, 60, 1, 0)],
    [(PLAIN, 1, 1, 0), (PLAIN, 1, 1, 0), (PLAIN, 26, 0, 1), (PLAIN, 2, 0, 1), (PLAIN, 28, 1, 1),
     (PLAIN, 1, 1, 0), (PLAIN, 1, 1, 0), (PLAIN, 3, 0, 0), (PLAIN, 1, 1, 0)],
    [(PLAIN, 2, 2, 0), (PLAIN, 33, 0, 1), (PLAIN, 3, 3, 0), (PLAIN, 5, 0, 0), (PLAIN, 4, 4, 0)],
    [(ASIDE, 50, 0, 0), (ASIDE, 60, 0, 0), (ASIDE, 20, 1, 0), (ASIDE, 90, 0, 0), (ASIDE, 15, 0, 0)],
    [(PLAIN, 16, 0, 1), (PLAIN, 70, 5, 1), (PLAIN, 11, 0, 1), (PLAIN, 14, 14, 0), (PLAIN, 4, 2, 0)],
    [(PLAIN, 3, 3, 0), (PLAIN, 5, 5, 0), (PLAIN, 4, 3, 0), (ASIDE, 33, 0, 0), (PLAIN, 24, 20, 0)],
]


def block_features(places: list[int], words: list[int], linked: list[int]) -> np.ndarray:
    """A row per block of a page: its place, words and link density, then words and link density
    of the block before and of the block after."""
    n = len(places)
    own = np.zeros((n + 2, 2))
    own[1:-1, 0] = words
    own[1:-1, 1] = np.array(linked) / np.maximum(1, words)
    return np.column_stack([places, own[1:-1], own[:-2], own[2:]])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int) -> tuple | float:
    """A decision tree of (feature, threshold, tree up to it, tree above it); leaves are the share
    of label 1. Splits have the least Gini impurity, the first of equal ones."""
    share = float(labels.mean())
    if depth == 0 or share in (0, 1):
        return share
    best = None
    for k in range(features.shape[1]):
        values = np.unique(features[:, k])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, k] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, k, float(threshold), low
    if best is None:
        return share
    _, k, threshold, low = best
    return (k, threshold, grow_tree(features[low], labels[low], depth - 1),
            grow_tree(features[~low], labels[~low], depth - 1))


@cache
def block_tree() -> tuple | float:
    """The tree trained on ``LABELLED_PAGES``."""
    features, labels = [], []
    for page in LABELLED_PAGES:
        places, words, linked, main = zip(*page)
        features.append(block_features(places, words, linked))
        labels += main
    return grow_tree(np.concatenate(features), np.array(labels), TREE_DEPTH)


def is_main(tree: tuple | float, block: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return tree >= 0.5


class BlockReader(HTMLParser):
    """Collects a page's text blocks: their text, place, words and words in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts, self.places, self.words, self.linked = [], [], [], []
        self.open: list[tuple[str, int]] = []
        self.pieces: list[str] = []
        self.in_link, self.linked_words = False, 0

    def place(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            self.texts.append(" ".join(words))
            self.places.append(self.place())
            self.words.append(len(words))
            self.linked.append(min(self.linked_words, len(words)))
        self.pieces, self.linked_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append("\n")
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            if tag in BLOCK_TAGS:
                self.end_block()
            if self.open and (self.open[-1][0] == "p" and tag in BLOCK_TAGS
                              or self.open[-1][0] == tag and tag in SIBLING_TAGS):
                self.open.pop()
            if tag != "hr":
                self.open.append((tag, self._place_inside(tag, dict(attrs))))

    def _place_inside(self, tag: str, attrs: dict[str, str | None]) -> int:
        around = self.place()
        if tag in HIDDEN_TAGS or "hidden" in attrs or around == HIDDEN:
            return HIDDEN
        if tag in ASIDE_TAGS or around == ASIDE:
            return ASIDE
        if tag in ("article", "main"):
            return ARTICLE
        if tag in ("html", "body"):
            return around
        names = {tag} if tag == "header" else set()
        for value in (attrs.get("class"), attrs.get("id"), attrs.get("role")):
            for name in (value or "").lower().split():
                parts = re.split("[^a-z]+", name)
                if parts[0] not in ("has", "with", "no", "without"):
                    names.update(parts)
        if names & ASIDE_NAMES or around != ARTICLE and names & HEADER_NAMES:
            return ASIDE
        return around

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            if tag in BLOCK_TAGS:
                self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if self.place() != HIDDEN:
            self.pieces.append(data)
            if self.in_link:
                self.linked_words += len(data.split())


def main_text(html: str) -> str:
    """The text blocks of a page that belong to its article, joined by empty lines."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    if not reader.texts:
        return ""
    places = reader.places
    if ARTICLE in places:
        places = [BESIDE_ARTICLE if p == PLAIN else p for p in places]
    tree, blocks = block_tree(), block_features(places, reader.words, reader.linked).tolist()
    return "\n\n".join(text for text, block in zip(reader.texts, blocks) if is_main(tree, block))


@F.arrow_udf(T.StringType())
def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``main_text`` of a column of pages."""
    for batch in pages:
        yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    The text is the article with its headings, without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles, markup and reader comments. Character references
    are decoded, and white space inside a block, line breaks included, becomes one space. Null,
    empty and textless pages have an empty text. Repeated rows give repeated rows; other columns
    are not read.
    """
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_texts`` of the pages table."""
    send_small_batches(spark)
    return page_texts(read_table(spark, folder, "pages"))
