"""The main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
words, its link density, the same for its neighbours, and the kind of
containers it stands in.  A decision tree, trained on a small table of
labelled blocks, tells content from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and

#: Elements that never hold text to read.
HIDDEN = frozenset("script style template noscript title svg canvas iframe object select textarea button".split())
#: Hidden elements that cannot hold paragraphs: where one starts, they have ended.
SHORT = frozenset("button select svg".split())
PARAGRAPHS = frozenset("article main section p h1 h2 h3 h4 h5 h6 ul ol table form button select".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Containers that a page sets apart from its content, by element or role.
APART = frozenset("nav header footer aside form menu dialog navigation banner contentinfo complementary search".split())
#: Containers of content.
CONTENT = frozenset("article main".split())
#: Words in a class or id that mark adverts, notices, menus and reader comments.
APART_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent copyright disclaimer footer header login menu nav navbar navigation newsletter notice popup "
                        "promo related reply replies share sharing sidebar signup social sponsor sponsored subscribe "
                        "toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Words in a class that say what a container has around it, not what it is.
STATES = frozenset("has is no not with without".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "apart", "content")

#: Labelled blocks, made up for training: the features in order, then 1 for content.
LABELLED = """
 1 1.0  0 0.0  1 1.0 1 0 0
 2 1.0  1 1.0  3 1.0 1 0 0
 6 1.0  4 1.0 12 0.0 1 0 0
 1 1.0  1 1.0  1 1.0 0 0 0
 3 1.0  2 1.0  2 1.0 0 0 0
 9 0.9  5 1.0  7 0.8 0 0 0
 4 0.8 30 0.1  6 0.9 0 0 0
12 0.0  6 1.0  8 0.0 1 0 0
25 0.0 60 0.0 14 0.0 1 0 0
18 0.2 40 0.0  0 0.0 1 0 0
60 0.1 12 0.0 33 0.0 1 0 0
 7 0.0 80 0.0  0 0.0 1 0 0
 2 0.0  3 0.0  5 0.0 1 0 0
 5 0.0  9 0.0 12 0.0 1 1 0
31 0.1 22 0.0 17 0.0 1 1 0
 3 1.0 50 0.0 45 0.0 1 1 0
 4 0.0 16 0.0  0 0.0 0 0 0
 2 0.0  1 1.0  3 0.9 0 0 0
 3 0.5  2 0.7  2 1.0 0 0 0
 5 0.0  4 0.0  3 0.0 0 0 0
 8 0.0  1 0.0 70 0.0 0 1 1
 1 0.0 12 0.0 55 0.0 0 1 1
 1 0.0  1 0.0  1 0.0 0 1 1
 2 0.0  6 1.0  0 0.0 0 1 1
 4 1.0 44 0.0 61 0.0 0 1 1
35 0.1  9 0.0 80 0.0 0 1 1
90 0.0 35 0.1 12 0.0 0 1 1
14 0.3 28 0.0  6 0.0 0 1 1
 6 0.0 20 0.0 15 0.0 0 1 1
40 0.0  8 0.0 52 0.1 0 0 1
75 0.1 40 0.0 30 0.0 0 0 1
28 0.0 75 0.1  4 0.0 0 0 1
22 0.0 31 0.0 26 0.2 0 0 1
16 0.1 90 0.0 41 0.0 0 0 1
 2 0.9  0 0.0 20 0.0 0 0 0
 5 1.0 40 0.0 30 0.0 0 0 0
 3 0.9 20 0.0  1 1.0 0 0 0
 1 0.0 21 0.0 21 0.0 0 0 1
 2 0.0 18 0.0 25 0.0 0 0 1
21 0.0  2 0.9  1 0.0 0 0 1
 2 0.0  1 1.0 19 0.0 0 0 1
 3 0.0  2 1.0 34 0.0 0 0 1
 8 0.0  1 1.0 52 0.0 0 0 1
45 0.0  3 1.0  2 0.0 0 0 1
30 0.0  1 0.0  1 0.0 0 0 1
18 0.0  2 0.0 40 0.0 0 0 1
24 1.0  6 1.0 18 0.9 0 0 0
20 0.8  3 1.0 11 1.0 0 0 0
 6 0.0 40 0.0 52 0.0 0 0 1
 3 0.0 33 0.0 28 0.1 0 0 1
 8 0.0 21 0.0 60 0.0 0 0 1
50 0.0 20 0.0  0 0.0 0 1 1
12 0.0  3 0.0  2 0.0 0 1 1
 5 0.0  9 0.0  1 0.0 0 1 1
 4 0.2 33 0.0  3 1.0 0 1 1
30 0.0 60 0.0  2 1.0 0 1 1
 9 0.9  5 0.0  7 0.8 0 1 1
 4 0.0  2 0.0  3 0.0 0 1 1
"""


def _names(values: dict[str, str | None]) -> set[str]:
    """The words of an element's classes and id, without names such as ``has-sidebar``."""
    names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
    words = [{w.lower() for w in _WORDS.findall(name)} for name in names]
    return set().union(*(w for w in words if not w & STATES))


class _Blocks(HTMLParser):
    """Collects ``[text pieces, characters in links, apart, content]`` blocks.

    Elements may lack their end tag.  A link or hidden element then ends with the
    element around it, a link also where the next one starts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.hidden: list[tuple[str, int]] = []  # with the number of elements around it
        self.link: int | None = None  # the number of elements around the open link
        self.blocks: list[list] = [[[], 0, 0, 0]]

    def _break(self):
        if self.blocks[-1][0]:
            self.blocks.append([[], 0, 0, 0])

    def _close(self, depth: int):
        """Ends everything inside the first ``depth`` open elements."""
        del self.open[depth:]
        while self.hidden and self.hidden[-1][1] > depth:
            self.hidden.pop()
        if self.link is not None and self.link > depth:
            self.link = None

    def handle_starttag(self, tag, attrs):
        if tag in PARAGRAPHS and self.hidden and self.hidden[-1][0] in SHORT:
            self.hidden.pop()
        if tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        elif tag == "a":
            self.link = len(self.open) if "href" in dict(attrs) else None
        elif tag == "br":
            self.handle_data(" ")
        if tag in INLINE:
            return
        self._break()
        if tag in VOID or tag in HIDDEN:
            return
        values = dict(attrs)
        kind = {tag, (values.get("role") or "").lower()}
        names = _names(values)
        apart, content = self.open[-1][1:] if self.open else (0, 0)
        if kind & CONTENT:
            apart, content = 0, 1
        elif kind & APART or names & APART_NAMES and tag not in ("html", "body"):
            apart = 1
        elif names & CONTENT_NAMES:
            content = 1
        self.open.append((tag, apart, content))

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            for at in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[at][0] == tag:
                    depth = self.hidden[at][1]
                    del self.hidden[at:]
                    self._close(depth)
                    break
        elif tag == "a":
            self.link = None
        elif tag not in INLINE:
            self._break()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    self._close(at)
                    break

    def handle_data(self, data):
        if self.hidden:
            return
        block = self.blocks[-1]
        block[0].append(data)
        if self.link is not None:
            block[1] += len(data)
        if self.open:
            block[2:] = self.open[-1][1:]


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The page's blocks of text in order, and the features of each."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = []
    for pieces, linked, apart, content in parser.blocks:
        joined = "".join(pieces)
        if text := _SPACE.sub(" ", joined).strip():
            found.append((text, text.count(" ") + 1, linked / len(joined), apart, content))
    if not found:
        return [], np.zeros((0, len(FEATURES)))
    texts, words, links, apart, content = zip(*found)
    own = np.array([words, links], float)
    wide = np.pad(own, ((0, 0), (1, 1)))
    return list(texts), np.vstack([own, wide[:, :-2], wide[:, 2:], apart, content]).T


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 1):
    """A decision tree: a share of content, or (feature, limit, below, above).
    Each split lowers the Gini impurity most."""
    share = labels.mean()
    if share in (0, 1) or len(labels) < 2 * least:
        return float(share)
    best = None
    for feature in range(rows.shape[1]):
        for limit in np.unique(rows[:, feature])[1:]:
            below = rows[:, feature] < limit
            n, p, q = below.mean(), labels[below].mean(), labels[~below].mean()
            impurity = n * p * (1 - p) + (1 - n) * q * (1 - q)
            if min(below.sum(), (~below).sum()) >= least and (best is None or impurity < best[0] - 1e-12):
                best = impurity, feature, limit, below
    if best is None:
        return float(share)
    _, feature, limit, below = best
    return feature, float(limit), grow(rows[below], labels[below], least), grow(rows[~below], labels[~below], least)


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The leaf value of each row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    below = rows[:, feature] < limit
    out = np.empty(len(rows))
    out[below], out[~below] = classify(low, rows[below]), classify(high, rows[~below])
    return out


@lru_cache(maxsize=1)
def content_tree():
    """The tree trained on the labelled blocks."""
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The content blocks of one page, joined by line breaks."""
    texts, features = text_blocks(html or "")
    return "\n".join(t for t, own in zip(texts, classify(content_tree(), features)) if own > 0.5)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)`` of every row: the page's main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one line break.  Null, empty
    and text-free pages give an empty text.  Rows are independent: repeated rows
    and null ids come back as they are; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, id_and(rows, "text string"))
