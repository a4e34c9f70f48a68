"""Extract a page's main text: flat blocks, judged by a small decision tree."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|noscript|template|title|svg|iframe|select|textarea|button)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
# Elements that don't end a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav header footer aside form dialog menu".split())
# Words in class, id or role of elements that hold no main text; "no-sidebar" or "has-sidebar" is the page around one.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bwithout[-_])"
    r"(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|share(?![-_](?!bar|box|buttons?|icons?|links?|tools?))|sidebar|"
    r"social|sponsor\w*|subscribe|widget)(?![a-z])", re.I)
# Page builders call the parts of an article widgets, too.
BUILDER_NAMES = re.compile(r"(?<![a-z])widget(?![a-z])", re.I)
FORM = re.compile(r"<form(?=[\s/>])|</form(?=[\s/>])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ARTICLE = frozenset(("article", "main"))
# Elements without content, which have no end tag.
VOID = frozenset("area base basefont bgsound col embed frame hr input keygen link meta param source track".split())
# The open elements that a start tag ends.
ROWS = ("tbody", "thead", "tfoot")
ENDS = {**dict.fromkeys(
            "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
            "h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), ("p",)),
        "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
        "tr": ("tr", "caption"), **dict.fromkeys(ROWS, (*ROWS, "caption"))}
# Elements that confine what is open in them: a tag of the given name ends nothing outside; CELLS are for all other names.
CELLS = ("td", "th", "caption", "table")
LIMITS = {"li": ("ul", "ol", "menu", *CELLS), "dt": ("dl", *CELLS), "dd": ("dl", *CELLS),
          **dict.fromkeys(("td", "th", "tr", "caption", "table", *ROWS), ("table",))}
# Where a block stands: neither, in the article, in something beside it, or in something that only its name puts there.
OPEN, MAIN, BESIDE, NAMED_BESIDE = 0, 1, 2, 3

FEATURES = ("place", "words", "link_density", "words_before", "links_before", "words_after", "links_after")
# Blocks labelled by hand: the features above, then 1 for main text.
LABELLED = (
    (1, 8, 0.0, 6, 1.0, 40, 0.0, 1), (1, 45, 0.0, 8, 0.0, 60, 0.0, 1), (1, 2, 0.0, 45, 0.0, 30, 0.0, 1),
    (1, 1, 0.0, 80, 0.0, 12, 0.0, 1), (1, 120, 0.05, 30, 0.0, 3, 0.0, 1), (1, 14, 0.3, 50, 0.0, 70, 0.1, 1),
    (1, 5, 1.0, 60, 0.0, 40, 0.0, 1), (1, 3, 0.0, 9, 0.0, 10, 0.0, 1), (1, 30, 0.0, 2, 0.0, 12, 0.0, 1),
    (1, 60, 0.0, 1, 1.0, 8, 0.1, 1), (1, 4, 0.0, 0, 0.0, 0, 0.0, 1), (1, 25, 0.0, 7, 0.0, 9, 0.0, 1),
    (2, 1, 1.0, 0, 0.0, 1, 1.0, 0), (2, 1, 1.0, 1, 1.0, 1, 1.0, 0), (2, 2, 1.0, 1, 1.0, 12, 0.0, 0),
    (2, 9, 0.0, 1, 1.0, 8, 0.0, 0), (2, 12, 0.0, 3, 0.0, 0, 0.0, 0), (2, 40, 0.0, 55, 0.0, 35, 0.0, 0),
    (2, 70, 0.0, 60, 0.0, 20, 0.0, 0), (2, 25, 0.1, 4, 0.0, 30, 0.0, 0), (2, 6, 0.5, 90, 0.0, 0, 0.0, 0),
    (2, 15, 0.0, 60, 0.0, 60, 0.0, 0), (2, 3, 0.0, 45, 0.0, 2, 0.0, 0), (2, 100, 0.0, 5, 0.0, 5, 0.0, 0),
    (0, 50, 0.0, 10, 0.0, 60, 0.0, 1), (0, 35, 0.05, 60, 0.0, 45, 0.0, 1), (0, 80, 0.1, 3, 1.0, 55, 0.0, 1),
    (0, 22, 0.0, 40, 0.0, 30, 0.0, 1), (0, 65, 0.0, 70, 0.0, 4, 0.5, 1), (0, 18, 0.1, 55, 0.0, 48, 0.1, 1),
    (0, 7, 0.0, 50, 0.0, 60, 0.0, 1), (0, 6, 0.0, 2, 1.0, 75, 0.0, 1), (0, 28, 0.2, 33, 0.0, 21, 0.1, 1),
    (0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 1, 1.0, 2, 1.0, 3, 1.0, 0), (0, 4, 0.8, 1, 1.0, 40, 0.0, 0),
    (0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 5, 0.0, 3, 0.9, 4, 0.0, 0), (0, 30, 0.9, 3, 1.0, 5, 0.7, 0),
    (0, 12, 0.7, 60, 0.0, 10, 0.8, 0), (0, 6, 0.0, 4, 0.5, 0, 0.0, 0), (0, 20, 0.6, 25, 0.7, 30, 0.6, 0),
    # Article text between links: a headline after navigation, a last paragraph before a footer, a lone paragraph.
    (1, 3, 0.0, 2, 1.0, 50, 0.0, 1), (1, 6, 0.0, 1, 1.0, 35, 0.0, 1), (1, 7, 0.0, 12, 0.9, 4, 0.0, 1),
    (1, 40, 0.0, 55, 0.0, 2, 1.0, 1), (1, 5, 0.0, 70, 0.0, 9, 1.0, 1), (1, 90, 0.1, 30, 0.0, 1, 1.0, 1),
    (1, 60, 0.0, 2, 1.0, 3, 1.0, 1), (1, 4, 0.0, 1, 1.0, 1, 1.0, 1), (1, 12, 0.0, 8, 0.8, 15, 0.9, 1),
    (1, 2, 1.0, 30, 0.0, 3, 1.0, 1), (1, 9, 0.7, 4, 1.0, 25, 0.0, 1), (1, 1, 0.0, 3, 1.0, 2, 1.0, 1),
    (0, 45, 0.0, 60, 0.0, 2, 1.0, 1), (0, 70, 0.0, 2, 1.0, 4, 1.0, 1), (0, 30, 0.1, 25, 0.0, 8, 0.9, 1),
    (0, 2, 0.0, 40, 0.0, 50, 0.0, 1), (0, 4, 0.0, 1, 1.0, 35, 0.0, 1), (0, 5, 0.0, 30, 0.0, 2, 1.0, 1),
    (0, 3, 0.0, 60, 0.0, 25, 0.0, 1), (0, 1, 0.0, 20, 0.0, 22, 0.0, 1), (0, 6, 0.0, 45, 0.0, 1, 1.0, 1),
    (0, 30, 0.0, 3, 0.0, 15, 0.0, 1), (0, 20, 0.0, 4, 0.0, 0, 0.0, 1), (0, 12, 0.0, 2, 1.0, 10, 0.0, 1),
    (0, 9, 0.0, 0, 0.0, 0, 0.0, 1), (0, 14, 0.0, 1, 1.0, 2, 1.0, 1), (0, 4, 0.0, 3, 0.0, 8, 0.0, 1),
    (0, 2, 0.0, 0, 0.0, 12, 0.0, 1), (0, 5, 0.0, 2, 0.0, 0, 0.0, 1), (0, 8, 0.0, 4, 1.0, 9, 0.0, 1),
    (1, 6, 0.0, 4, 0.5, 0, 0.0, 1), (1, 20, 0.0, 10, 0.4, 30, 0.0, 1), (1, 3, 0.0, 6, 0.6, 2, 1.0, 1),
    (0, 40, 0.0, 10, 0.5, 30, 0.0, 1), (0, 15, 0.0, 4, 0.4, 0, 0.0, 1), (0, 10, 0.0, 30, 0.6, 2, 1.0, 1),
    (0, 3, 1.0, 50, 0.0, 2, 1.0, 0), (0, 8, 0.9, 70, 0.0, 0, 0.0, 0), (0, 15, 0.8, 40, 0.0, 60, 0.0, 0),
    (0, 2, 1.0, 0, 0.0, 45, 0.0, 0), (0, 5, 1.0, 6, 0.0, 30, 0.0, 0), (0, 25, 0.7, 3, 0.0, 5, 0.0, 0))

class Node(NamedTuple):
    feature: int = -1     # -1: a leaf
    limit: float = 0.0    # rows up to it go left
    left: object = None
    right: object = None
    main: bool = False


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8) -> Node:
    """Decision tree that splits where the Gini impurity falls most."""
    if depth == 0 or y.all() or not y.any():
        return Node(main=2 * y.sum() >= len(y) > 0)
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            impurity = sum(2 * p.mean() * (1 - p.mean()) * len(p) for p in (y[low], y[~low]))
            best = min(best, (impurity, f, limit))
    if best[0] == np.inf:
        return Node(main=2 * y.sum() >= len(y))
    low = x[:, best[1]] <= best[2]
    return Node(best[1], best[2], grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1))


def judge(tree: Node, x: np.ndarray) -> np.ndarray:
    if tree.feature < 0:
        return np.full(len(x), tree.main)
    low = x[:, tree.feature] <= tree.limit
    out = np.empty(len(x), dtype=bool)
    out[low], out[~low] = judge(tree.left, x[low]), judge(tree.right, x[~low])
    return out


def page_forms(page: str) -> set[int]:
    """Where forms start that hold more than half of the page: some sites put every page into one."""
    found, end = set(), len(page)
    for tag in reversed(list(FORM.finditer(page))):
        if tag[0][1] == "/":
            end = tag.start()
        elif 2 * (end - tag.start()) > len(page):
            found.add(tag.start())
    return found


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page in order: text, words, words inside links, and where the block stands.

    An article inside an element that only its name puts beside the main text is main text
    again, unless its own name says otherwise or it is part of another article, as comments are.
    """
    blocks, parts, linked = [], [], []
    within: list[tuple[str, int]] = []                  # open elements, and where the text in them stands
    held: dict[str, list[int]] = defaultdict(list)      # their places in the list, by name
    place, link, wrappers = OPEN, 0, page_forms(page)

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                in_links = len(html.unescape(" ".join(linked)).split())
                blocks.append((text, text.count(" ") + 1, in_links, min(place, BESIDE)))
            parts.clear()
            linked.clear()

    def leave(name: str) -> None:
        """End the innermost element of this name, and all that is open in it."""
        at = held[name][-1] if held[name] else -1
        if at >= 0 and all(name == limit or not held[limit] or held[limit][-1] < at for limit in LIMITS.get(name, CELLS)):
            while len(within) > at:
                held[within.pop()[0]].pop()

    def inside(name: str, attributes: str) -> int:
        """Where the text of a new element stands."""
        names = NAMED.findall(attributes) if name not in ("html", "body") else ()
        named = any(ASIDE_NAMES.search(BUILDER_NAMES.sub("", v) if place == MAIN else v) for v in names)
        if place == BESIDE:
            return BESIDE
        if name in ARTICLE:
            return place if place == NAMED_BESIDE and (named or name == "article" and held["article"]) else MAIN
        if name in ASIDE and not (place == MAIN and name == "header"):
            return BESIDE
        return NAMED_BESIDE if named else place

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if link:
                linked.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                link = 0 if m[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            leave(name)
        else:
            for ended in ENDS.get(name, ()):
                leave(ended)
            place = within[-1][1] if within else OPEN
            if name not in VOID and not m[4].endswith("/"):
                within.append((name, place if m.start() in wrappers else inside(name, m[4])))
                held[name].append(len(within) - 1)
        place = within[-1][1] if within else OPEN
    parts.append(page[at:])
    close()
    return blocks


def block_features(blocks: Sequence[tuple[str, int, int, int]]) -> np.ndarray:
    """A row per block: its place, and words and link density of itself and its neighbours."""
    words = np.array([0, *(b[1] for b in blocks), 0], dtype=float)
    links = np.array([0, *(b[2] for b in blocks), 0]) / np.maximum(words, 1)
    return np.column_stack([[b[3] for b in blocks], words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url",
                      labelled: Sequence[Sequence[float]] = LABELLED) -> DataFrame:
    """The article of every page, without what surrounds it.

    A page is cut into flat blocks at its block-level tags.  A decision tree, trained on
    the ``labelled`` blocks, keeps or drops each by its word count and link density, those
    of its neighbours, and whether it stands in an article or in an element beside it.
    White space inside a block becomes one space; blocks are joined by an empty line.

    Returns one row per input row: id, url, ``text`` (empty if there is none),
    ``n_chars`` (code points) and ``n_blocks``.  Null html is empty.
    """
    table = np.array(labelled, dtype=float)
    tree = grow_tree(table[:, :-1], table[:, -1] == 1)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for page in frame["html"]:
                blocks = text_blocks(page or "")
                kept = [b[0] for b, keep in zip(blocks, judge(tree, block_features(blocks))) if keep] if blocks else []
                text = "\n\n".join(kept)
                out.append((text, len(text), len(kept)))
            yield pd.concat([frame[["id", "url"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["text", "n_chars", "n_blocks"])], axis=1)

    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInPandas(extract, "id string, url string, text string, n_chars long, n_blocks long").select(
        F.col("id").cast(pages.schema[id_col].dataType).alias(id_col), F.col("url").alias(url_col),
        "text", "n_chars", "n_blocks")
