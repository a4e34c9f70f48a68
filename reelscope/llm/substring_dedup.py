"""Remove strings of bytes that an earlier document already has, with a multi-string suffix order.

The suffixes of many short strings are ordered column by column: each round puts two
more symbols before every suffix and updates the order of the whole collection from
the symbols that stand before it (its Burrows-Wheeler transform).  Only the symbols of
a suffix's first window count.  Equal windows end up side by side.

Texts are cut so that this works in parallel.  Every 50-byte window belongs to the
smallest hash inside it, and windows in a row that share it travel together as one
string.  Equal windows share it too, so they meet in the same task.
"""

from __future__ import annotations

import hashlib
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.arrays import FACTOR, Texts, covered, find, lay_out, mixed, portions, window_codes, window_min
from reelscope.llm.blocks import NO_ID, by_key, cut, part_edges, shared_names, shared_set, text_blocks

BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)
PLACE = np.uint64(2**32 - 1)
SPREAD = 2         # parts of strings for each block: a string is several times as long as the stretch it stands for
TOGETHER = 8_000   # strings whose suffixes are ordered at once: they stay in the processor's cache


class Strings(NamedTuple):
    """Stretches of windows in a row that share their smallest hash."""

    name: np.ndarray     # made from that hash
    doc: np.ndarray
    start: np.ndarray    # first byte of the first window
    windows: np.ndarray  # how many there are


def cut_strings(texts: Texts, width: int) -> Strings:
    """Every window of ``width`` bytes of every text, in exactly one string."""
    core = width // 2 - 1
    n = len(texts.data) - width + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return Strings(none.astype(np.uint64), none, none, none)
    code = window_codes(BYTE_CODE[texts.data], core)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    value = (code & ~PLACE) | np.arange(len(code), dtype=np.uint64)
    place = (window_min(value, width - core + 1) & PLACE).astype(np.int64)
    gap = texts.bounds[1:] - 1
    whole = ~covered(n, np.clip(gap - width + 1, 0, n), np.clip(gap + 1, 0, n))
    before = np.concatenate([[False], whole[:-1]])
    start = np.flatnonzero(whole & (~before | np.concatenate([[True], place[1:] != place[:-1]])))
    ends = np.flatnonzero(whole & ~np.append(whole[1:], False))
    stop = np.minimum(np.append(start[1:], n), ends[np.searchsorted(ends, start)] + 1) if len(start) else start
    # Smallest hashes are small numbers: mixed again, they spread evenly over the parts.
    return Strings(mixed(code[place[start]]), np.searchsorted(texts.bounds, start, side="right") - 1, start, stop - start)


def identities(texts: Texts, s: Strings, width: int) -> np.ndarray:
    """A hash of each string's bytes, from its first and last window."""
    code = window_codes(BYTE_CODE[texts.data], width)
    return mixed(code[s.start] * FACTOR + code[s.start + s.windows - 1]) + s.windows.astype(np.uint64)


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, end to end."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(size.sum())]


def suffix_order(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The places ``at`` in the order of the suffixes that start there, as far as their first ``width`` symbols tell.

    Each round has the last symbols of all these stretches in order.  Sorting them by the
    two symbols before, and keeping the order of equals, gives the order of two more.
    """
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    order = at.astype(np.int32)
    for column in range(width - 2, -1, -2):
        order = order[np.argsort(pairs[order + column], kind="stable")]
    return order[np.argsort(data[order], kind="stable")] if width % 2 else order


def earliest_holder(data: np.ndarray, start: np.ndarray, size: np.ndarray, ids: np.ndarray,
                    width: int) -> np.ndarray:
    """For each place in ``data``, the smallest id of a string that holds the window starting there."""
    owner = np.repeat(np.arange(len(start)), size + 1)
    count = size - width + 1  # shorter suffixes hold no window
    order = suffix_order(data, np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum()), width)
    lowest = np.full(len(data), NO_ID, dtype=np.int64)
    if len(order):
        equal = np.ones(len(order) - 1, dtype=bool)
        for step in range(width):  # length of the common prefix of neighbours, up to the width
            still = np.flatnonzero(equal)
            equal[still] = data[order[still] + step] == data[order[still + 1] + step]
        new = np.concatenate([[True], ~equal])
        lowest[order] = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    return lowest


def holder_runs(data: np.ndarray, start: np.ndarray, size: np.ndarray, ids: np.ndarray, width: int,
                names: np.ndarray) -> np.ndarray:
    """Windows in a row with the same earliest holder: string name, first and last window, and that holder."""
    begin = np.cumsum(size + 1) - size - 1
    joined = np.zeros(int((size + 1).sum()), dtype=np.uint8)
    joined[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())] = gathered(data, start, size)
    holder = earliest_holder(joined, begin, size, ids, width)
    count = size - width + 1
    at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    owner, value = np.repeat(np.arange(len(start)), count), holder[at]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])]))
    end = np.append(new[1:], len(at)) - 1
    return np.stack([names[owner[new]], at[new] - begin[owner[new]], at[end] - begin[owner[new]], value[new]])


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               width: int = 50) -> DataFrame:
    """Drop every byte inside a ``width``-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are judged
    on the input.  Returns one row per document: id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches), ``kept_sha256`` (of the remaining bytes) and
    ``kept`` (those bytes).  Null text is empty.  Texts with the same id don't remove
    each other's bytes; a null id comes after all others.
    """
    if width < 8:
        raise ValueError("width must be at least 8 bytes")
    blocks, parts = text_blocks(docs, id_col, text_col)

    def names(texts: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for lo, hi in portions(texts):
            s = cut_strings(lay_out(texts[lo:hi]), width)
            found.append((s.name, ids[lo + s.doc]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def send(key: tuple, frame: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        known, texts, ids = shared_set(shared), frame["text"].tolist(), frame["id"].to_numpy()
        out = []
        for lo, hi in portions(texts):
            block = lay_out(texts[lo:hi])
            s = cut_strings(block, width)
            hit = find(known, cut(s.name)) >= 0
            if not hit.any():
                continue
            s = Strings(*(x[hit] for x in s))
            same, row, low, high = by_key(identities(block, s, width), ids[lo + s.doc])
            # Dealt by name, so that strings with common windows meet.
            order = np.argsort(s.name[row], kind="stable")
            same, row, low, high = same[order], row[order], low[order], high[order]
            edge = part_edges(s.name[row], SPREAD * parts)
            size = s.windows[row] + width - 1
            for p in np.flatnonzero(np.diff(edge)):
                mine = slice(edge[p], edge[p + 1])
                out.append((p, key[0], np.stack([
                    same[mine].view(np.int64), s.name[row[mine]].view(np.int64), low[mine], high[mine], size[mine]]).tobytes(),
                            zlib.compress(gathered(block.data, s.start[row[mine]], size[mine]).tobytes(), 1)))
        return pd.DataFrame(out, columns=["part", "block", "rows", "data"])

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(b, dtype=np.int64).reshape(5, -1) for b in frame["rows"]]
        same, name, low, high, size = np.concatenate(each, axis=1)
        block = np.repeat(frame["block"].to_numpy(), [x.shape[1] for x in each])
        begin = np.cumsum(size) - size
        data, end = np.empty(size.sum(), dtype=np.uint8), 0
        for packed in frame["data"]:
            piece = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
            data[end:end + len(piece)] = piece
            end += len(piece)
        # Copies of a string, from any block, are ordered once.
        text, row, lowest, _ = by_key(same.view(np.uint64), low)
        order = np.argsort(name[row], kind="stable")
        changes = np.concatenate([[0], np.flatnonzero(np.diff(name[row[order]])) + 1])
        cuts = np.append(np.unique(changes[np.searchsorted(changes, np.arange(0, len(order), TOGETHER), side="right") - 1]),
                         len(order))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            mine = order[a:b]
            found.append(holder_runs(data, begin[row[mine]], size[row[mine]], lowest[mine], width, mine))
        owner, first, last, value = np.concatenate(found, axis=1)
        order = np.argsort(owner, kind="stable")
        first, last, value = first[order], last[order], value[order]
        runs = np.bincount(owner, minlength=len(text))
        run = np.cumsum(runs) - runs
        asked = np.searchsorted(text, same.view(np.uint64))
        n = runs[asked]
        which = np.repeat(run[asked] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        entry = np.repeat(np.arange(len(same)), n)
        back = value[which] < high[entry]
        which, entry = which[back], entry[back]
        answer = np.stack([same[entry], first[which], last[which], value[which]], axis=1)
        # Entries came in rows of one block each, so most answers to a block stand together.
        to = block[entry]
        first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]])) if len(to) else to
        return pd.DataFrame([(to[a], answer[a:b].tobytes()) for a, b in zip(first, np.append(first[1:], len(to)))],
                            columns=["block", "rows"])

    def strip(frame: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        texts, ids, out = frame["text"].tolist(), frame["id"].to_numpy(), []
        table = np.concatenate([np.zeros((0, 4), np.int64), *(
            np.frombuffer(b, dtype=np.int64).reshape(-1, 4) for b in repeated["rows"])])
        key = table[:, 0].astype(np.uint64)
        order = np.argsort(key, kind="stable")
        table, (text, run) = table[order], np.unique(key[order], return_index=True)
        runs = np.diff(np.append(run, len(table)))
        for lo, hi in portions(texts):
            block = lay_out(texts[lo:hi])
            gone = np.zeros(len(block.data), dtype=bool)
            if len(text):
                s = cut_strings(block, width)
                row = find(text, identities(block, s, width)) if len(s.start) else s.start
                at = np.flatnonzero(row >= 0)
                n = runs[row[at]]
                which = np.repeat(run[row[at]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                at = np.repeat(at, n)
                earlier = table[which, 3] < ids[lo + s.doc[at]]
                start = s.start[at[earlier]]
                gone = covered(len(gone), start + table[which[earlier], 1], start + table[which[earlier], 2] + width)
            for i in range(lo, hi):
                a, b = block.bounds[i - lo], block.bounds[i - lo + 1] - 1
                lost = gone[a:b]
                kept = (block.data[a:b][~lost] if lost.any() else block.data[a:b]).tobytes()
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append((ids[i], b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    shared = shared_names(blocks, parts, names)
    repeated = blocks.groupBy("block").cogroup(shared.groupBy("block")) \
        .applyInPandas(send, "part int, block int, rows binary, data binary") \
        .repartition(2 * SPREAD * parts, "part").groupBy("part").applyInPandas(match, "block int, rows binary")
    result = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInPandas(
        strip, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
                         "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
