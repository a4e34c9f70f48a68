"""Quality classifier trained on trusted positives and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.arrays import IS_SPACE, lay_out, portions, words
from reelscope.session import materialize

FOLDS = 5


def _group(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


UPPER, LOWER = _group(bytes(range(65, 91))), _group(bytes(range(97, 123)))
GROUPS = [  # bytes whose share of a text is a feature
    UPPER, LOWER, _group(b"0123456789"), _group(bytes(range(128, 256))), IS_SPACE, _group(b"\n"), _group(b".,;:'\"-()?"),
    _group(b"!"), _group(b"|"), _group(b"#$%&*"), _group(b"@/\\=+_<>[]{}~^`")]
N_FEATURES = 2 * len(GROUPS) + 7


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row per text: shares of kinds of characters, word lengths and repetition.  An empty text is all zeros but the constant."""
    block = lay_out(texts)
    begin, size = block.bounds[:-1], np.diff(block.bounds) - 1
    found = words(block)
    n = np.bincount(found.doc, minlength=len(texts))
    per_byte, per_word = np.maximum(size, 1), np.maximum(n, 1)
    share = np.stack([np.add.reduceat(g[block.data], begin, dtype=np.int64) for g in GROUPS], axis=1).astype(float)
    share[:, [4, 5]] -= 1  # the line feed that lay_out adds
    share = np.clip(share / per_byte[:, None], 0, 1)
    length = found.end - found.start
    repeated = np.concatenate([[False], (found.code[1:] == found.code[:-1]) & (found.doc[1:] == found.doc[:-1])])
    last = block.data[found.end - 1]
    shouted = UPPER[last] | (UPPER[block.data[found.start]] & UPPER[block.data[np.minimum(found.start + 1, len(block.data) - 1)]])
    odd = ~(UPPER | LOWER | GROUPS[2] | GROUPS[3] | GROUPS[6])[last]
    by_word = [np.bincount(found.doc, w, minlength=len(texts)) / per_word for w in (length, repeated, shouted, odd)]
    return np.column_stack([np.ones(len(texts)), share, np.sqrt(share), by_word[0] / 10, *by_word[1:],
                            np.sqrt(by_word[1]), np.log1p(n) / 10])


def _sums(features: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over unlabelled and positive rows that one step needs."""
    k = len(weights)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(k * k + 2 * k + 4)
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["x"].to_numpy())
            z = x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            cost, good = np.logaddexp(0, z), frame["positive"].to_numpy()
            total += np.concatenate([((x * (p * (1 - p))[:, None]).T @ x).ravel(), p @ x, x[good].sum(axis=0),
                                     [len(x), cost.sum(), good.sum(), cost[good].sum()]])
        yield pd.DataFrame({"at": np.arange(len(total)), "v": total})

    rows = features.mapInPandas(add, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    v = rows.sort_values("at")["v"].to_numpy() if len(rows) else np.zeros(k * k + 2 * k + 4)
    return {"bend": v[:k * k].reshape(k, k), "pull": v[k * k:k * k + k], "positive": v[k * k + k:k * k + 2 * k],
            "n": v[-4], "cost": v[-3], "n_positive": v[-2], "positive_cost": v[-1]}


def fit(features: DataFrame, prior: float, ridge: float = 1e-4, steps: int = 12) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk with logistic loss.

    The risk of calling a document good when it is not is estimated as that of all
    unlabelled text less the prior's share of positives.  It can't be negative; a step
    that makes it so has begun to fit noise, so it is halved and is the last.
    """
    w, before = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for _ in range(steps):
        s = _sums(features, w)
        if not s["n"] or not s["n_positive"]:
            break
        if s["cost"] / s["n"] < prior * s["positive_cost"] / s["n_positive"]:
            return (w + before) / 2
        slope = s["pull"] / s["n"] - prior * s["positive"] / s["n_positive"] + ridge * w
        move = np.linalg.solve(s["bend"] / s["n"] + ridge * np.eye(len(w)), slope)
        move *= min(1.0, 20 / max(1e-9, np.abs(move).max()))
        before, w = w, w - move
        if np.abs(move).max() < 1e-3:
            break
    return w


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3, row_col: str | None = None) -> DataFrame:
    """Probability that each document is good, learnt from positives and unlabelled text.

    Labels count only where crc32 of the id, as text, isn't a multiple of five; the other
    documents take no part in training.  Only the text is an input.  The class prior is
    the share of positives among the labels that count.  Without positives all scores are 0.5.

    Returns one row per input row: id, ``held_out``, ``score`` and ``predicted`` (1 if the
    score reaches ``threshold``).  Null text is empty; a null id is never held out.
    ``row_col`` names a column of row numbers to return as well, where ids may be null or repeated.
    """
    held = F.coalesce(F.crc32(F.col("id").cast("binary")) % FOLDS == 0, F.lit(False))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts):
                yield pd.DataFrame({"id": frame["id"].to_numpy()[lo:hi], "row": frame["row"].to_numpy()[lo:hi],
                                    "x": pd.Series(list(text_features(texts[lo:hi])), dtype=object)})

    row = F.col(row_col) if row_col else F.lit(0)
    features = materialize(
        docs.select(F.col(id_col).cast("string").alias("id"), row.cast("long").alias("row"), F.col(text_col).alias("text"))
        .mapInPandas(describe, "id string, row long, x array<double>").withColumn("held_out", held))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"),
                                                              (F.col(label_col) == 1).alias("good"))
    known = known.where(~held).groupBy("id").agg(F.min("good").alias("good"))
    prior = known.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.5
    training = materialize(features.where("not held_out").join(known.where("good"), "id", "left")
                           .select("x", F.col("good").isNotNull().alias("positive")))
    weights = fit(training, min(prior, 0.999))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                z = np.stack(frame["x"].to_numpy()) @ weights
                yield pd.DataFrame({"id": frame["id"], "row": frame["row"], "held_out": frame["held_out"],
                                    "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))})

    return features.mapInPandas(judge, "id string, row long, held_out boolean, score double").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), *([F.col("row").alias(row_col)] if row_col else []))
