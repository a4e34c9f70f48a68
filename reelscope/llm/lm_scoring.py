"""Score documents with a small masked language model trained on the whole collection.

A network reads the word on either side of a masked one and predicts the masked
word's class.  Each frequent word is a class of its own; the other words are classed
by shape, and a word's share of its class is counted in the whole collection.  The sum
of the log-probabilities of a document's words, each masked in turn, is the document's
pseudo-log-likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.arrays import Texts, Words, find, lay_out, portions, words
from reelscope.llm.stored import stored
from reelscope.session import materialize

TOKENS = 256       # classes: 0 marks the edge of a text, then come frequent words, then word shapes
SHAPES = 48
COUNTED = 1 << 16  # words whose counts every task holds; those of all others are joined
AT_ONCE = 1 << 18  # characters whose words are laid out together, so that their arrays use the same memory again
WIDTH, HIDDEN = 16, 32


def token_ids(texts: Texts, found: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Token of each word: its own if it is frequent, else one for its shape.

    A shape combines length, first character (upper case, other letter, neither)
    and last character (letter or not, ASCII or not).
    """
    place = find(vocabulary, found.code)
    first, last = texts.data[found.start], texts.data[found.end - 1]
    size = np.searchsorted([4, 7, 11], found.end - found.start, side="left")
    upper, lower = (first >= 65) & (first <= 90), (first >= 97) & (first <= 122) | (first >= 128)
    letter = (last >= 97) & (last <= 122) | (last >= 65) & (last <= 90)
    shape = size * 12 + np.where(upper, 0, np.where(lower, 1, 2)) * 4 + letter * 2 + (last >= 128)
    return np.where(place >= 0, place + 1, TOKENS - SHAPES + shape).astype(np.int64)


def beside(found: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each word's neighbours; 0 where the text ends."""
    turn = np.flatnonzero(found.doc[1:] != found.doc[:-1])
    left, right = np.concatenate([values[:1], values[:-1]]), np.concatenate([values[1:], values[:1]])
    left[:1], right[-1:] = 0, 0
    left[turn + 1], right[turn] = 0, 0
    return left, right


def windows(texts: Texts, found: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Each class with those of both neighbours, as one number."""
    ids = token_ids(texts, found, vocabulary)
    left, right = beside(found, ids)
    return (left * TOKENS + right) * TOKENS + ids


def input_rows(found: Words, ids: np.ndarray, own: int) -> np.ndarray:
    """Rows of the input tables that make up each word: its class's, and two of ``own`` chosen by its hash."""
    pick = np.stack([found.code % np.uint64(own), (found.code >> np.uint64(32)) % np.uint64(own)], axis=1)
    return np.concatenate([ids[:, None], TOKENS + pick.astype(np.int64)], axis=1)


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, the total of ``n`` for each, and one place where it stands."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[start], np.add.reduceat(n[order], start), order[start]


def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash, shape class and count of the different words."""
    def counted(texts: list[str | None]) -> tuple[np.ndarray, ...]:
        block = lay_out(texts)
        found = words(block)
        code, n, at = add_up(found.code, np.ones(len(found.code), dtype=np.int64))
        return code, n, token_ids(block, found, np.zeros(0, dtype=np.uint64))[at]

    for frame in frames:
        texts = frame["text"].tolist()
        for lo, hi in portions(texts):
            some = texts[lo:hi]
            code, n, shape = map(np.concatenate, zip(*(counted(some[a:b]) for a, b in portions(some, AT_ONCE))))
            code, n, at = add_up(code, n)
            yield pd.DataFrame({"code": code.view(np.int64), "shape": shape[at], "n": n})


# Weights ---------------------------------------------------------------------------

def new_weights(seed: int, own: int = 0) -> dict[str, np.ndarray]:
    """Random weights; the ``own`` rows that tell words of a class apart start at 0."""
    rng = np.random.default_rng(seed)
    none = np.zeros((own, WIDTH))
    return {"left": np.concatenate([rng.normal(0, 0.3, (TOKENS, WIDTH)), none]),
            "right": np.concatenate([rng.normal(0, 0.3, (TOKENS, WIDTH)), none]),
            "hidden": rng.normal(0, (2 * WIDTH) ** -0.5, (2 * WIDTH, HIDDEN)), "bend": np.zeros(HIDDEN),
            "out": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, TOKENS)), "bias": np.zeros(TOKENS)}


def hidden_values(w: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and hidden values of each pair of neighbours; the last hidden value is 1.

    A neighbour is one row of its input table, or the sum of several.
    """
    inputs = np.concatenate([sum(w[k].take(rows, axis=0) for rows in at.reshape(len(at), -1).T)
                             for k, at in (("left", left), ("right", right))], axis=1)
    hidden = np.tanh(inputs @ w["hidden"] + w["bend"])
    return inputs, np.concatenate([hidden, np.ones_like(hidden[:, :1])], axis=1)


def class_scores(hidden: np.ndarray, out: np.ndarray, block: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of all classes for ``block`` rows at a time; their exponentials are finite.

    The last row of ``out`` is the bias.  A block should fit into the processor's cache.
    """
    # Hidden values lie between -1 and 1, so small weights can't give scores that need a shift.
    large = np.abs(out).sum(axis=0).max() > 60
    for lo in range(0, len(hidden), block):
        rows = slice(lo, lo + block)
        scores = hidden[rows] @ out
        if large:
            scores -= scores.max(axis=1, keepdims=True)
        yield rows, scores


def log_chances(w: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, token: np.ndarray, block: int = 512) -> np.ndarray:
    """Log-probability of one class between each pair of neighbours."""
    hidden = hidden_values(w, left, right)[1]
    own, total = np.empty_like(hidden[:, 0]), np.empty_like(hidden[:, 0])
    one = np.ones(TOKENS, dtype=hidden.dtype)
    for rows, scores in class_scores(hidden, np.concatenate([w["out"], w["bias"][None]]), block):
        own[rows] = scores[np.arange(len(scores)), token[rows]]
        total[rows] = np.exp(scores, out=scores) @ one
    return own - np.log(total)


def gradients(w: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, row: np.ndarray, token: np.ndarray,
              n: np.ndarray, block: int = 512) -> dict[str, np.ndarray]:
    """Of the mean negative log-likelihood of classes seen ``n`` times between the neighbours of ``row``.

    ``row`` ascends, and no pair of ``row`` and ``token`` comes twice.
    """
    inputs, hidden = hidden_values(w, left, right)
    out, one = np.concatenate([w["out"], w["bias"][None]]), np.ones(TOKENS, dtype=hidden.dtype)
    part = (n / n.sum()).astype(hidden.dtype)
    weight = np.bincount(row, part, len(left)).astype(hidden.dtype)
    slope, back = np.zeros_like(out), np.empty_like(hidden[:, :-1])
    for rows, error in class_scores(hidden, out, block):
        first, last = np.searchsorted(row, [rows.start, rows.stop])
        np.exp(error, out=error)
        # Each row is its error divided by ``scale``, which then goes to the few hidden values, not to all classes.
        scale, at = weight[rows] / (error @ one), row[first:last] - rows.start
        error[at, token[first:last]] -= part[first:last] / scale[at]
        slope += (hidden[rows] * scale[:, None]).T @ error
        np.multiply(error @ w["out"].T, scale[:, None], out=back[rows])
    back *= 1 - hidden[:, :-1] ** 2
    reach = back @ w["hidden"].T
    found = {"hidden": inputs.T @ back, "bend": back.sum(axis=0), "out": slope[:-1], "bias": slope[-1]}
    # Two values are added at once, as the parts of a complex number.
    two, cells = np.result_type(reach, 1j), np.arange(WIDTH // 2)
    for k, at, part in (("left", left, reach[:, :WIDTH]), ("right", right, reach[:, WIDTH:])):
        total, part = np.zeros(w[k].size // 2, dtype=two), np.ascontiguousarray(part).view(two).ravel()
        for rows in at.reshape(len(at), -1).T:
            np.add.at(total, (rows[:, None] * len(cells) + cells).ravel(), part)
        found[k] = total.view(reach.dtype).reshape(w[k].shape)
    return found


def counted_examples(frames: Iterator[pd.DataFrame], batch: int = 512) -> Iterator[tuple[np.ndarray, ...]]:
    """Batches of neighbour pairs and the counts of the classes seen between them."""
    for frame in frames:
        for lo in range(0, len(frame), batch):
            part = frame.iloc[lo:lo + batch]
            row = np.repeat(np.arange(len(part)), part["tokens"].str.len())
            pair = part["pair"].to_numpy()
            yield (pair // TOKENS, pair % TOKENS, row, np.concatenate(part["tokens"].to_numpy()),
                   np.concatenate(part["counts"].to_numpy()))


def contexts(texts: list[str | None], vocabulary: np.ndarray, own: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts, their classes, and the input rows of both neighbours."""
    block = lay_out(texts)
    found = words(block)
    ids = token_ids(block, found, vocabulary)
    return found, ids, *beside(found, input_rows(found, ids, own))


def in_batches(parts: Iterable[tuple[np.ndarray, ...]], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of equally long arrays, ``size`` at a time, however many each part has."""
    held: tuple[np.ndarray, ...] = ()
    for part in parts:
        held = tuple(np.concatenate(pair) for pair in zip(held, part)) if held else part
        full = len(held[0]) // size * size
        for lo in range(0, full, size):
            yield tuple(values[lo:lo + size] for values in held)
        held = tuple(values[full:] for values in held)
    if held and len(held[0]):
        yield held


def word_examples(texts: list[str | None], vocabulary: np.ndarray, own: int, batch: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Batches of the words of some texts, each word seen once between its neighbours."""
    parts = (contexts(texts[lo:hi], vocabulary, own)[1:] for lo, hi in portions(texts, AT_ONCE))
    for token, left, right in in_batches(parts, batch):
        yield left, right, np.arange(len(token)), token, np.ones(len(token))


def train(data: DataFrame, examples: Callable, w: dict[str, np.ndarray], rounds: int, rate: float) -> dict:
    """Fit the network to all ``examples`` that the rows of ``data`` give.

    Each round every partition takes Adam steps on its share, starting from the shared
    weights; the results are averaged by the number of words behind them.
    """
    w, names = dict(w), list(w)
    # One set of weights for each task slot, however many files the data lie in.
    data = data.coalesce(data.sparkSession.sparkContext.defaultParallelism)
    for turn in range(rounds):
        step = rate * 0.6 ** turn

        def fit(frames: Iterator[pd.DataFrame], w: dict = w, step: float = step) -> Iterator[pd.DataFrame]:
            w, seen, t = {k: v.astype(np.float32) for k, v in w.items()}, 0.0, 0
            first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
            for left, right, row, token, n in examples(frames):
                t += 1
                seen += float(n.sum())
                # The moments are kept as plain sums, 10 and 100 times the usual means.
                root = math.sqrt(1 - 0.99 ** t)
                for k, g in gradients(w, left, right, row, token, n).items():
                    first[k] *= 0.9
                    first[k] += g
                    second[k] *= 0.99
                    second[k] += np.square(g, out=g)
                    size = np.sqrt(second[k], out=g)
                    size += 1e-7 * root
                    change = np.divide(first[k], size, out=size)
                    change *= step * root / (1 - 0.9 ** t)
                    w[k] -= change
            if seen:
                flat = np.concatenate([w[k].ravel() for k in names]).astype(float) * seen
                yield pd.DataFrame({"at": np.arange(len(flat) + 1), "v": np.append(flat, seen)})

        summed = data.mapInPandas(fit, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
        if summed.empty:
            break
        flat = summed.sort_values("at")["v"].to_numpy()
        flat, at = flat[:-1] / flat[-1], 0
        for k in names:
            w[k] = flat[at:at + w[k].size].reshape(w[k].shape)
            at += w[k].size
    return w


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole collection.

    Training first uses the counts of all windows of classes, then every window of
    every document with its actual words.  The tables that tell words apart grow with
    the number of different words.  Tasks hold the counts of the ``COUNTED`` most frequent
    words; all others are looked up in the counts of the whole collection by a join.

    Returns id, ``n_tokens``, ``log_likelihood`` (the sum; 0 for a text without
    words) and ``mean_log_likelihood`` per token (null for such a text).  Null text is
    empty.  One row per input row, repeated ids included.
    """
    # Ids travel as text: pandas has no long column with nulls.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = stored(rows.select("text").mapInPandas(count_words, "code long, shape long, n long")
                   .groupBy("code").agg(F.first("shape").alias("shape"), F.sum("n").alias("n")))
    top = known.orderBy(F.desc("n"), "code").limit(COUNTED).toPandas()
    common = top.head(TOKENS - SHAPES - 1)
    vocabulary = np.sort(common["code"].to_numpy(dtype=np.int64).view(np.uint64))
    counted = top["code"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(counted)
    counted, share = counted[order], np.append(np.log(top["n"].to_numpy(dtype=float))[order], 0)
    # Words in each class; a frequent word is all of its own.
    size = np.ones(TOKENS)
    for r in known.groupBy("shape").agg(F.sum("n").alias("n")).collect():
        size[r["shape"]] = max(1, r["n"] - common.loc[common["shape"] == r["shape"], "n"].sum())
    # Pairs of rows are four times as many as different words.
    own = 2 * math.isqrt(known.count()) + 2

    def count_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts):
                some = texts[lo:hi]
                blocks = (lay_out(some[a:b]) for a, b in portions(some, AT_ONCE))
                parts = (np.unique(windows(b, words(b), vocabulary), return_counts=True) for b in blocks)
                value, n, _ = add_up(*map(np.concatenate, zip(*parts)))
                yield pd.DataFrame({"window": value, "n": n})

    def all_examples(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts):
                yield from word_examples(texts[lo:hi], vocabulary, own, max(512, own))

    counts = materialize(
        rows.select("text").mapInPandas(count_windows, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
        .groupBy(F.expr(f"window div {TOKENS}").alias("pair"))
        .agg(F.collect_list(F.struct((F.col("window") % TOKENS).alias("t"), "n")).alias("of"))
        .select("pair", F.col("of.t").alias("tokens"), F.col("of.n").alias("counts")))
    w = train(counts, counted_examples, new_weights(7, own), rounds=6, rate=0.01)
    w = train(rows.select("text"), all_examples, w, rounds=1, rate=0.002)
    w, spread = {k: v.astype(np.float32) for k, v in w.items()}, -np.log(size)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts, AT_ONCE):
                found, ids, left, right = contexts(texts[lo:hi], vocabulary, own)
                value = spread[ids]
                for at in range(0, len(ids), 4096):
                    part = slice(at, at + 4096)
                    value[part] += log_chances(w, left[part], right[part], ids[part])
                place = find(counted, found.code)
                rare = ids >= TOKENS - SHAPES
                value += np.where(rare & (place >= 0), share[place], 0)
                rare &= place < 0
                n = np.bincount(found.doc, minlength=hi - lo)
                edge = np.cumsum(np.bincount(found.doc[rare], minlength=hi - lo))[:-1]
                yield pd.DataFrame({"id": frame["id"].to_numpy()[lo:hi], "n": n,
                                    "total": np.bincount(found.doc, value, minlength=hi - lo),
                                    "rare": pd.Series(np.split(found.code[rare].view(np.int64), edge), dtype=object)})

    scored = stored(rows.mapInPandas(score, "id string, n long, total double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    # A word seen once adds log 1.
    shares = scored.select("row", F.explode("rare").alias("code")) \
        .join(known.where("n > 1").select("code", F.log("n").alias("share")), "code") \
        .groupBy("row").agg(F.sum("share").alias("share"))
    total = F.col("total") + F.coalesce("share", F.lit(0.0))
    return scored.drop("rare").join(shares, "row", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_tokens"),
        total.alias("log_likelihood"), F.try_divide(total, F.col("n")).alias("mean_log_likelihood"))
