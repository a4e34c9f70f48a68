"""Remove passages of words that an earlier document already has, found by recompression.

Recompression rewrites a text in rounds: a run of one word gets a name, then pairs
of neighbours get names, then pairs of those.  Whether two neighbours pair up, and
what the pair is called, depends on the two alone, so all documents agree on the
names without exchanging a table, and two copies of a passage get the same names
except near its ends.
"""

from __future__ import annotations

import hashlib
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.arrays import FACTOR, covered, find, lay_out, mixed, portions, window_codes, window_min, words
from reelscope.llm.blocks import NO_ID, by_key, cut, part_edges, shared_names, shared_set, text_blocks

ROUNDS = 3     # of pairing: a symbol stands for up to 8 words
SPAN = 8       # words that a place's name covers at least; 15 at most
RUN = np.uint64(0x5851F42D4C957F2D)
SECOND = np.uint64(0xD1342543DE82EF95)


class Symbols(NamedTuple):
    code: np.ndarray
    doc: np.ndarray
    start: np.ndarray    # first word
    end: np.ndarray      # behind its last word
    run: np.ndarray      # stands for a repeated word


def recompress(code: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols of all texts after naming runs, then ``rounds`` rounds of pairs.

    A run's name leaves out its length, and runs never pair: a window that cuts a
    run still sees the same name.
    """
    if not len(code):
        none = np.zeros(0, dtype=np.int64)
        return Symbols(code, doc, none, none, none.astype(bool))
    start = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])]))
    end = np.append(start[1:], len(code))
    run = end - start > 1
    s = Symbols(np.where(run, mixed(code[start] + RUN), code[start]), doc[start], start, end, run)
    for turn in range(rounds):
        side = (mixed(s.code + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = side[:-1] & ~side[1:] & (s.doc[1:] == s.doc[:-1]) & ~s.run[:-1] & ~s.run[1:]
        head, tail = np.append(pair, False), np.concatenate([[False], pair])
        code, end = s.code.copy(), s.end.copy()
        code[head] = mixed(s.code[head] * FACTOR + s.code[tail])
        end[head] = s.end[tail]
        s = Symbols(*(x[~tail] for x in (code, s.doc, s.start, end, s.run)))
    return s


def named_places(s: Symbols, n_words: int, width: int) -> tuple[np.ndarray, ...]:
    """Places that any two copies of a window of ``width`` words share: name, document, start, end, run.

    A name covers neighbouring symbols of at least eight words.  A window keeps its
    symbols but for 8 words at either end, so any stretch of ``width`` - 30 starts
    lies inside; the smallest name of each such stretch is kept, and all names with a run.
    """
    if not len(s.code):
        return s.code, s.doc, s.start, s.end, s.run
    size = np.where(s.run, SPAN, s.end - s.start)
    reach = np.concatenate([[0], np.cumsum(size)])
    last = np.searchsorted(reach, reach[:-1] + SPAN) - 1
    whole = last < len(size)
    last = np.minimum(last, len(size) - 1)
    whole &= s.doc[last] == s.doc
    name = np.zeros(len(size), dtype=np.uint64)
    at = np.arange(len(size))
    for step in range(SPAN):
        inside = at + step <= last
        name[inside] = name[inside] * FACTOR + s.code[(at + step)[inside]]
    name, run = mixed(name), s.run[last]
    stretch = max(1, min(width - 32, n_words))
    value = np.full(n_words, np.uint64(2**64 - 1))
    plain = whole & ~run
    value[s.start[plain]] = name[plain]
    low = window_min(value, stretch)
    edge = np.zeros(stretch - 1, dtype=np.uint64)
    best = ~window_min(~np.concatenate([edge, low, edge]), stretch)  # the largest minimum of all stretches around
    keep = whole & (run | (best[s.start] == name))
    return name[keep], s.doc[keep], s.start[keep], s.end[last][keep], run[keep]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 50) -> DataFrame:
    """Drop every word inside a window of ``width`` words that a document with a smaller id also has.

    Windows are judged on the input.  Names shared by several documents point to the
    windows that may repeat; a 128-bit hash of all words of such a window then decides.

    Returns one row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words joined by single spaces) and ``kept_text``.  Words are runs between ASCII
    white space.  Null text has none.  Texts with the same id don't remove each other's
    words; a null id comes after all others.
    """
    if width < 33:
        raise ValueError("width must be at least 33 words: shorter windows may share no name")
    blocks, parts = text_blocks(docs, id_col, text_col)

    def places(texts: list[str]):
        for lo, hi in portions(texts):
            found = words(lay_out(texts[lo:hi]))
            yield lo, hi, found, named_places(recompress(found.code, found.doc), len(found.code), width)

    def names(texts: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [(name, ids[lo + doc]) for lo, _, _, (name, doc, *_) in places(texts)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def hashes(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return window_codes(code, width), window_codes(mixed(code + SECOND), width, SECOND)

    def send(key: tuple, frame: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        known, texts, ids = shared_set(shared), frame["text"].tolist(), frame["id"].to_numpy()
        sent = []
        for lo, _, found, (name, _, start, end, run) in places(texts):
            n = len(found.code) - width + 1
            hit = find(known, cut(name)) >= 0
            if n < 1 or not hit.any():
                continue
            start, end, run = start[hit], end[hit], run[hit]
            # Windows that hold the place; those that touch it if it has a run.
            first = np.where(run, start - width + 1, end - width)
            last = np.where(run, end, start + 1)
            maybe = covered(n, np.clip(first, 0, n), np.clip(last, 0, n))
            at = np.flatnonzero(maybe & (found.doc[:n] == found.doc[width - 1:]))
            one, two = hashes(found.code)
            sent.append((one[at], two[at], ids[lo + found.doc[at]]))
        if not sent:
            return pd.DataFrame({"part": [], "block": [], "rows": []})
        one, two, doc = (np.concatenate(x) for x in zip(*sent))
        one, row, low, high = by_key(one, doc)
        edge = part_edges(one, parts)
        # Column by column, as ids compress well; the last bit says that the block has more than one.
        table = np.stack([one.view(np.int64), two[row].view(np.int64), 2 * low + (low != high)])
        full = np.flatnonzero(np.diff(edge))
        return pd.DataFrame({"part": full.astype(np.int32), "block": np.int32(key[0]),
                             "rows": [table[:, edge[p]:edge[p + 1]].tobytes() for p in full]})

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(b, dtype=np.int64).reshape(3, -1) for b in frame["rows"]]
        one, two, low = np.concatenate(each, axis=1)
        block = np.repeat(frame["block"].to_numpy(), [x.shape[1] for x in each])
        order = np.lexsort((two, one))
        one, two, low, block = one[order], two[order], low[order], block[order]
        new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        lowest = np.minimum.reduceat(low >> 1, np.flatnonzero(new))[np.cumsum(new) - 1]
        back = np.flatnonzero((lowest < low >> 1) | (low & 1 == 1))
        answer, block = np.stack([one[back], two[back], lowest[back]]), block[back]
        return pd.DataFrame([(b, answer[:, block == b].tobytes()) for b in np.unique(block)], columns=["block", "rows"])

    def strip(frame: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        texts, ids, out = frame["text"].tolist(), frame["id"].to_numpy(), []
        table = np.concatenate([np.zeros((3, 0), np.int64), *(
            np.frombuffer(b, dtype=np.int64).reshape(3, -1) for b in repeated["rows"])], axis=1)
        one, two, lowest = table[:, np.argsort(table[0].view(np.uint64), kind="stable")]
        one, two = one.view(np.uint64), two.view(np.uint64)
        for lo, hi in portions(texts):
            gone, bounds = None, None
            if len(one):
                found = words(lay_out(texts[lo:hi]))
                first, second = hashes(found.code)
                row = find(one, first)
                at = np.flatnonzero(row >= 0)
                row = row[at]
                at = at[(two[row] == second[at]) & (lowest[row] < ids[lo + found.doc[at]])
                        & (found.doc[at] == found.doc[np.minimum(at + width - 1, len(found.doc) - 1)])]
                gone = covered(len(found.code), at, at + width)
                bounds = np.searchsorted(found.doc, np.arange(hi - lo + 1))
            for i in range(lo, hi):
                kept = texts[i].encode("utf-8", "replace").split()
                n = len(kept)
                if gone is not None and (mine := gone[bounds[i - lo]:bounds[i - lo + 1]]).any():
                    kept = list(compress(kept, ~mine))
                text = b" ".join(kept)
                out.append((ids[i], n, n - len(kept), hashlib.sha256(text).hexdigest(), text.decode()))
        return pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    shared = shared_names(blocks, parts, names)
    repeated = blocks.groupBy("block").cogroup(shared.groupBy("block")) \
        .applyInPandas(send, "part int, block int, rows binary") \
        .groupBy("part").applyInPandas(match, "block int, rows binary")
    result = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInPandas(
        strip, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
                         "n_words", "n_removed", "kept_sha256", "kept_text")
