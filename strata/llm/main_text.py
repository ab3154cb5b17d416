"""The main text of web pages: flat text blocks, judged by a small decision tree.

A page is cut into blocks at every tag that breaks a line. A block is described by
its number of words and its share of linked words, by those of the blocks before
and after it, and by where it stands: inside the article, inside page furniture
(menus, footers, adverts, comments, …), or neither. A decision tree learned from
the labelled blocks below says which blocks are text that a reader came for.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<svg(?=[\s/])[^>]*/>
    |<(script|style|title|textarea|noscript|template|select|iframe|svg)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>
    |</?[a-z][^>]*(?:>|\Z)
    |<[!?][^>]*(?:>|\Z)""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements whose end is looked for, because what is inside depends on them.
CONTAINERS = frozenset("div section article main nav header footer aside form menu dialog ul ol table figure".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Words in class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies footer header login masthead menu modal nav navbar navigation newsletter notice popup promo promotion related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments discussion replies respond disqus".split())
ASIDE, OPEN, ARTICLE = range(1, 4)
PLAIN, NAMED, COMMENTS = range(3)  # what an element's names hint at

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "place", "in_named", "in_comments")
#: Labelled blocks: the features up to place in order (linked shares in percent; place 1 furniture, 2 neither, 3 article), then 1 for main text.
LABELLED = """
    9 0 1 100 60 0 3 1
    60 0 9 0 45 0 3 1
    45 2 60 0 1 0 3 1
    1 0 45 2 30 0 3 1
    30 10 1 0 8 0 3 1
    3 0 80 0 70 5 3 1
    120 1 3 0 0 0 3 1
    2 0 2 0 2 0 3 1
    6 0 0 0 0 0 3 1
    14 40 50 0 35 0 3 1
    50 0 30 0 4 100 3 1
    12 0 5 100 6 100 3 1
    7 0 22 0 3 100 3 1
    1 0 6 0 5 0 3 1
    5 0 5 0 4 0 3 1
    33 0 70 0 5 0 3 1
    2 0 41 0 6 0 3 1
    64 6 6 0 4 0 3 1
    11 0 0 0 5 0 3 1
    90 0 100 0 3 60 3 1
    4 0 1 100 4 0 3 1
    16 0 8 0 6 100 3 1
    21 0 4 100 5 0 3 1
    3 33 15 0 4 0 3 1
    4 100 40 0 5 100 3 0
    5 100 4 100 6 100 3 0
    1 100 90 0 2 100 3 0
    8 0 1 100 9 0 1 0
    40 0 1 100 9 0 1 0
    1 100 1 100 1 100 1 0
    12 20 70 0 0 0 1 0
    90 0 10 0 80 0 1 0
    6 0 55 0 7 0 1 0
    70 0 8 0 55 0 2 1
    55 4 70 0 40 2 2 1
    38 0 55 4 3 0 2 1
    24 0 30 0 66 3 2 1
    18 5 65 0 22 0 2 1
    8 0 2 100 70 0 2 1
    5 0 48 0 52 0 2 1
    2 0 38 0 31 0 2 1
    42 0 51 0 4 100 2 1
    65 2 1 100 5 0 2 1
    29 0 44 0 6 0 2 1
    70 0 3 100 4 100 2 1
    35 0 0 0 0 0 2 1
    6 0 1 100 3 100 2 0
    2 100 2 100 1 100 2 0
    1 100 3 100 8 0 2 0
    10 90 12 85 9 95 2 0
    30 80 6 100 7 100 2 0
    4 0 2 100 2 100 2 0
    7 0 3 0 2 100 2 0
    5 100 60 0 50 0 2 0
    9 10 5 100 4 0 2 0
    3 0 4 0 5 0 2 0
"""
#: Elements that any of these blocks may stand in: the percentage of the page's text in one named like furniture, in one named like
#: comments (100 without such a name), and whether the block's label still holds there. A small one is what its name says, a frame is not.
AROUND = ((100, 100, 1), (85, 100, 1), (60, 100, 1), (100, 95, 1), (5, 100, 0), (20, 100, 0), (40, 100, 0), (100, 10, 0), (100, 50, 0), (100, 80, 0))


def grow(x: np.ndarray, y: np.ndarray) -> float | tuple:
    """A decision tree by Gini impurity: (feature, bound, tree up to the bound, tree beyond it), or the share of ones."""
    best, n = (2 * y.mean() * (1 - y.mean()) * len(y) - 1e-9, 0, 0.0), len(y)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for bound in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= bound
            a, b = y[low].mean(), y[~low].mean()
            best = min(best, (2 * a * (1 - a) * low.sum() + 2 * b * (1 - b) * (n - low.sum()), f, bound))
    if best[2] == 0:
        return float(y.mean())
    low = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow(x[low], y[low]), grow(x[~low], y[~low])


@lru_cache(maxsize=1)
def tree() -> float | tuple:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    every = [np.column_stack([table[:, :-1], np.tile([named, comments], (len(table), 1)), table[:, -1] * holds]) for named, comments, holds in AROUND]
    return grow(np.concatenate(every)[:, :-1], np.concatenate(every)[:, -1])


def is_main(features: tuple, node: float | tuple) -> bool:
    while isinstance(node, tuple):
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return node >= 0.5


def _name(attributes: str) -> int:
    """What an element's class, id and role hint at."""
    words = {w.lower() for value in NAMES.findall(attributes) for w in re.findall("[A-Za-z]+", value)} if "=" in attributes else set()
    return COMMENTS if words & COMMENT_NAMES else NAMED if words & FURNITURE_NAMES else PLAIN


def _place(name: str, around: int) -> int:
    """Where an element's content stands, given where the element does."""
    if name in ("article", "main"):
        return ARTICLE
    return ASIDE if name in FURNITURE or name == "header" and around != ARTICLE else around


def _closed_links(tags: list[re.Match]) -> set[int]:
    """Where the links begin that have an end tag before the next link."""
    closed, ends = set(), False
    for tag in reversed(tags):
        if (tag[3] or "").lower() == "a":
            if ends and not tag[2]:
                closed.add(tag.start())
            ends = bool(tag[2])
    return closed


def _shares(named: list[tuple[int, int]], held: list[int]) -> list[tuple[float, float]]:
    """For each named element, the least percentages of the page's words held by it or one around it: named like furniture, and like comments.

    Outside comments, their words do not count, so a long discussion does not make a short article look like furniture.
    """
    discussed = [False] * len(named)
    for k in range(1, len(named)):
        discussed[k] = named[k][0] == COMMENTS or discussed[named[k][1]]
    article = sum(n for n, d in zip(held, discussed, strict=True) if not d)
    for k in range(len(named) - 1, 0, -1):
        held[named[k][1]] += held[k]
    shares = [(100.0, 100.0)]
    for k in range(1, len(named)):
        hint, around = named[k]
        share = min(100.0, 100 * held[k] / max(1, held[0] if discussed[k] else article))
        in_named, in_comments = shares[around]
        shares.append((min(in_named, share), in_comments) if hint == NAMED else (in_named, min(in_comments, share)))
    return shares


def blocks(page: str) -> list[tuple[str, int, int, int, float, float]]:
    """A page's text blocks in order: text, words, linked words, place, and the two shares of the named elements around it."""
    found, parts, linked, in_link, closed = [], [], 0, False, False
    place, opened = OPEN, []
    named, held, inside = [(PLAIN, 0)], [0], 0  # named elements with the one around each, and their own words; 0 is the page

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        parts.append(text)
        if in_link:
            linked += len(text.split())

    def close() -> None:
        nonlocal linked, in_link
        words = "".join(parts).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), place, inside))
            held[inside] += len(words) if place != ASIDE else 0
        parts.clear()
        linked, in_link = 0, in_link and closed

    at = 0
    tags = list(TAG.finditer(page))
    closed_links = _closed_links(tags)
    for tag in tags:
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link, closed = not tag[2] and HREF.search(tag[4]) is not None, tag.start() in closed_links
        elif name and name not in INLINE and "-" not in name:  # elements that a page defines itself break no line
            close()
            if name not in CONTAINERS:
                continue
            if not tag[2]:
                opened.append((name, place, inside))
                place, hint = _place(name, place), _name(tag[4])
                if name in ("article", "main"):  # an article is no furniture, whatever the frame around it is called
                    while named[inside][0] == NAMED:
                        inside = named[inside][1]
                if hint == COMMENTS or hint == NAMED and name not in ("article", "main"):
                    named.append((hint, inside))
                    held.append(0)
                    inside = len(named) - 1
            elif any(name == n for n, *_ in opened):
                while (last := opened.pop())[0] != name:
                    pass
                _, place, inside = last
    add(page[at:])
    close()
    shares = _shares(named, held)
    return [(text, words, links, where, *shares[k]) for text, words, links, where, k in found]


def main_text(page: str | None) -> str:
    """The main blocks of a page, one per line; empty if it has none."""
    found = blocks(page or "")
    share = [(w, 100 * k / w) for _, w, k, *_ in found]
    around = [(0, 0.0), *share, (0, 0.0)]
    return "\n".join(b[0] for k, b in enumerate(found)
                     if is_main((*around[k + 1], *around[k], *around[k + 2], *b[3:]), tree()))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, 500):
            rows = batch.slice(a, 500)
            texts = [main_text(page.as_py()) for page in rows["html"]]
            yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page.

    Input: `page_id, url, html`; other columns are ignored. Returns one row per input
    row: `page_id, url, text, n_chars`. Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by line breaks. A null,
    empty or broken page gives what text it has, or an empty one.
    """
    pages = pages.select("page_id", "url", "html")
    schema = StructType([pages.schema["page_id"], pages.schema["url"]]).add("text", StringType()).add("n_chars", LongType())
    return pages.mapInArrow(_extract, schema)
