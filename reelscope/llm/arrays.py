"""Hashes of words and windows for many texts at once, as NumPy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplication is one-to-one modulo 2**64
LONG_WORD = 64
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Texts(NamedTuple):
    """Texts laid end to end, each followed by one line feed."""

    data: np.ndarray     # uint8
    bounds: np.ndarray   # start of each text in data, and the end of the last


class Words(NamedTuple):
    code: np.ndarray     # uint64 hash of each word
    doc: np.ndarray      # number of its text
    start: np.ndarray    # its bytes in Texts.data
    end: np.ndarray


def portions(texts: Sequence[str | None], size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters together; a longer text stands alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if held and held + n > size:
            yield first, i
            first, held = i, 0
        held += n
    if first < len(texts):
        yield first, len(texts)


def lay_out(texts: Sequence[str | None]) -> Texts:
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)])
    return Texts(np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8), bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: Texts) -> Words:
    """Runs of bytes between ASCII white space, with a hash of each."""
    gap = IS_SPACE[texts.data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    start, end = edge[::2], edge[1::2]
    size = end - start
    code = np.zeros(len(start), dtype=np.uint64)
    # Eight bytes at a time, from every position; what lies behind the word is masked.
    padded = np.concatenate([texts.data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(texts.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left, at, rest = slice(None), start, size
    while len(at):
        code[left] = mixed(code[left] + (eight[at] & LOW_BYTES[np.minimum(rest, 8)])) + rest.astype(np.uint64)
        more = np.flatnonzero((rest > 8) & (rest <= LONG_WORD))
        left = more if isinstance(left, slice) else left[more]
        at, rest = at[more] + 8, rest[more] - 8
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(texts.data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        code[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    return Words(mixed(code * FACTOR), np.searchsorted(texts.bounds, start, side="right") - 1, start, end)


def window_codes(code: np.ndarray, width: int, factor: np.uint64 = FACTOR) -> np.ndarray:
    """A hash of every run of ``width`` values, built from runs of doubling width."""
    if len(code) < width:
        return np.zeros(0, dtype=np.uint64)
    out, done, power, run, span = None, 0, factor, code, 1
    while True:
        if width & span:
            if out is None:
                out = run
            else:
                n = len(code) - done - span + 1
                out = out[:n] * power + run[done:done + n]
            done += span
        if done == width:
            return mixed(out[:len(code) - width + 1])
        run = run[:-span] * power + run[span:]
        span, power = span * 2, np.uint64(int(power) ** 2 % 2**64)


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every run of ``width`` values."""
    run, span = values, 1
    while span * 2 <= width:
        run, span = np.minimum(run[:-span], run[span:]), span * 2
    rest = width - span
    return np.minimum(run[:len(run) - rest], run[rest:]) if rest else run


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges [start, end)."""
    steps = np.bincount(start, minlength=size + 1)[:size + 1] - np.bincount(end, minlength=size + 1)[:size + 1]
    return np.cumsum(steps[:size]) > 0


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, or -1."""
    out = np.full(len(keys), -1, dtype=np.int64)
    if not len(table):
        return out
    # Most keys are absent: a bitmap settles those without a search.
    bits = max(10, int(len(table)).bit_length() + 4)
    seen = np.zeros(1 << bits, dtype=bool)
    seen[table >> np.uint64(64 - bits)] = True
    maybe = np.flatnonzero(seen[keys >> np.uint64(64 - bits)])
    at = np.minimum(np.searchsorted(table, keys[maybe]), len(table) - 1)
    hit = table[at] == keys[maybe]
    out[maybe[hit]] = at[hit]
    return out
