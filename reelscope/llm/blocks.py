"""Exchange of hashes between blocks of documents.

Long repeats are found in the same way whatever a text is made of.  Documents are
dealt into blocks of bounded size.  Each block names a few places of its texts by
hashes that depend only on the text around them, so equal passages have equal
names.  Only names that stand in two documents matter, and a block learns which of
its own do.  Names travel as sorted arrays, at most twice per block, so a passage
that fills a third of the collection costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20
KEY_BYTES = 5          # of a name, besides the part that it is dealt to
NO_ID = 2**62 - 1      # leaves a bit free beside an id


def text_blocks(docs: DataFrame, id_col: str, text_col: str, size: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Documents as (block, id, text), and the number of blocks.

    Null ids become the largest number, so they come after all others.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    parts = max(1, math.ceil(total / size))
    ident = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    rows = docs.select(F.pmod(F.xxhash64(ident, F.col(text_col)), F.lit(parts)).cast("int").alias("block"),
                       ident.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.repartition("block"), parts


def part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys; parts own equal ranges of keys."""
    first = np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, first), len(keys))


def by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys, a row that holds each, and the smallest and largest id of each."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else order
    if not len(first):
        return ranked, order, ids, ids
    return (ranked[first], order[first], np.minimum.reduceat(ids[order], first),
            np.maximum.reduceat(ids[order], first))


def _packed(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES:]).tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    out = np.zeros((len(blob) // KEY_BYTES, 8), dtype=np.uint8)
    out[:, 8 - KEY_BYTES:] = np.frombuffer(blob, dtype=np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel()


def cut(keys: np.ndarray) -> np.ndarray:
    """Keys as they are after their journey."""
    return keys & np.uint64(2**64 - 2 ** (64 - 8 * KEY_BYTES))


def standing_in_several(each: list[np.ndarray]) -> list[np.ndarray]:
    """Of each sorted array, the different keys that stand twice in all arrays together.

    One sort settles all of them, so the cost depends on the keys and not on the number of arrays.
    """
    together = np.concatenate(each)
    order = np.argsort(together, kind="stable")
    same = together[order[1:]] == together[order[:-1]]
    several = np.zeros(len(together), dtype=bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    edge = np.cumsum([0, *map(len, each)])
    again = np.concatenate([[False], together[1:] == together[:-1]])
    again[edge[:-1][edge[:-1] < len(together)]] = False
    several &= ~again
    return [keys[several[a:b]] for keys, a, b in zip(each, edge[:-1], edge[1:])]


def shared_names(blocks: DataFrame, parts: int,
                 names: Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(block, keys): for each block, those of its names that stand in several documents.

    ``names(texts, ids)`` gives the names in a block, each with its document's id.
    """
    def send(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        keys, ids = names(frame["text"].tolist(), frame["id"].to_numpy())
        keys, _, low, high = by_key(cut(keys), ids)
        keys = np.repeat(keys, 1 + (low != high))  # twice: in several documents of this block
        edge = part_edges(keys, parts)
        full = np.flatnonzero(np.diff(edge))
        return pd.DataFrame({"part": full.astype(np.int32), "block": np.int32(key[0]),
                             "keys": [_packed(keys[edge[p]:edge[p + 1]]) for p in full]})

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        found = standing_in_several([unpacked(b) for b in frame["keys"]])
        some = [i for i, keys in enumerate(found) if len(keys)]
        return pd.DataFrame({"block": frame["block"].to_numpy()[some], "keys": [_packed(found[i]) for i in some]})

    return blocks.groupBy("block").applyInPandas(send, "part int, block int, keys binary") \
        .groupBy("part").applyInPandas(match, "block int, keys binary")


def shared_set(frame: pd.DataFrame) -> np.ndarray:
    """All keys that a block has been sent, sorted."""
    return np.sort(np.concatenate([unpacked(b) for b in frame["keys"]])) if len(frame) else np.zeros(0, np.uint64)
