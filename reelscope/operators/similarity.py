"""Nearest labelled segments by cosine similarity of their image vectors.

Items are hashed into cells by random hyperplanes, several times over with
other planes, and compared with all items of their cells.  Nearest
neighbours get closer as items grow in number, at about the rate at which
more hyperplanes divide them, so recall holds at every size.  A cell that
is still too large, because its vectors lie close together, is halved at
the median along a random direction until it is small: that divides a
dense cluster as the hyperplanes divide the whole space.

Vectors of the same direction cannot be divided.  Of those, only the first
few items of the first few videos are searched for, which is all that any
answer can name; the other items take over their answers.

Zero vectors have similarity 0 to everything, so their answer is exact and
cheap: the first items of other videos in key order.  They are answers in
turn for items that have fewer neighbours of positive similarity than asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelscope.functions.vectors import dot_fixed, norm
from reelscope.session import materialize

KEYS = ["media_id", "start_ms", "end_ms"]
NB_KEYS = [f"nb_{c}" for c in KEYS]
OUT_COLUMNS = KEYS + ["rank"] + NB_KEYS + ["similarity"]
CELL_SCHEMA = "item long, nb_item long, similarity double"
DIGITS = 9          # of a unit vector; similarities are right to about as many
ROWS_AT_ONCE = 512  # of a cell's similarity matrix


def _cell_codes(vec, planes: np.ndarray):
    """One integer cell code per hash table, as an array column.

    Hashing is one matrix product per Arrow batch (vectors x hyperplanes),
    done with NumPy in a pandas UDF, then the signs are packed into bits.
    """
    tables, bits, dim = planes.shape
    flat = planes.reshape(tables * bits, dim).T.copy()
    weights = (1 << np.arange(bits)).astype(np.int64)

    @pandas_udf(T.ArrayType(T.LongType()))
    def codes(vecs: pd.Series) -> pd.Series:
        if vecs.empty:
            return pd.Series([], dtype=object)
        m = np.stack(vecs.to_numpy()).astype(np.float64)
        signs = (m @ flat > 0).reshape(len(m), tables, bits)
        return pd.Series(list(signs @ weights))

    return codes(vec)


def _halved(cells: DataFrame, cell_size: int, tables: int, dim: int, rng: np.random.Generator) -> list[DataFrame]:
    """The rows of ``cells`` (t, c, vec, ...), with every cell halved until it has ``cell_size`` rows at most.

    Large cells are few beside the items, so their table is broadcast and rows stay where they are.
    """
    small, cell = [], ["t", "c"]
    while True:
        ways = F.array(*[F.array(*[F.lit(float(x)) for x in way]) for way in rng.standard_normal((tables, dim))])
        large = materialize(cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > cell_size).drop("_n"))
        if large.isEmpty():
            return small + [cells]
        small.append(cells.join(F.broadcast(large), cell, "left_anti"))
        placed = cells.join(F.broadcast(large), cell).withColumn("_way", F.element_at(ways, F.col("t") + 1)) \
            .withColumn("_at", dot_fixed(F.col("vec"), F.col("_way"), dim)).drop("_way")
        middles = placed.groupBy(*cell).agg(F.percentile_approx("_at", 0.5).alias("_mid"))
        cells = materialize(placed.join(F.broadcast(middles), cell)
                            .withColumn("c", F.xxhash64("c", F.col("_at") > F.col("_mid")))
                            .drop("_at", "_mid"))


def _best_in_cell(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar items of other videos for each item of a cell; ties by item number."""
    cell = cell.sort_values("item", ignore_index=True)
    vecs = np.stack(cell["vec"].to_numpy()) / 10.0**DIGITS
    item, video = cell["item"].to_numpy(), pd.factorize(cell["video"])[0]
    later = np.arange(len(cell)) * 1e-15  # below any difference that counts; settles ties
    mine, other = [], []
    for lo in range(0, len(cell), ROWS_AT_ONCE):
        score = vecs[lo:lo + ROWS_AT_ONCE] @ vecs.T - later
        score[video[lo:lo + ROWS_AT_ONCE, None] == video] = -np.inf
        best = np.argpartition(-score, k - 1, axis=1)[:, :k] if k < len(cell) else \
            np.broadcast_to(np.arange(len(cell)), score.shape)
        row, place = np.nonzero(np.take_along_axis(score, best, axis=1) > -np.inf)
        mine.append(row + lo)
        other.append(best[row, place])
    mine, other = np.concatenate(mine), np.concatenate(other)
    return pd.DataFrame({"item": item[mine], "nb_item": item[other], "similarity": (vecs[mine] * vecs[other]).sum(axis=1)})


def _top_k(scored: DataFrame, k: int, keys: list[str] = KEYS, nb_keys: list[str] = NB_KEYS) -> DataFrame:
    """Keep the k best candidates per item; ties by the neighbour's keys.

    A neighbour met in several hash tables appears several times with the
    same similarity and keys, so it gets one dense rank; the repeats are
    dropped after the filter, within the window's partitioning (no shuffle).
    Each item has at most k candidates per table, so the window's groups
    are small.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("similarity"), *nb_keys)
    return (scored.withColumn("rank", F.dense_rank().over(w))
            .filter(F.col("rank") <= k)
            .dropDuplicates([*keys, "rank"])
            .select(*keys, F.col("rank").cast("int").alias("rank"), *nb_keys, "similarity"))


def _first_of_others(asking: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For each item of ``asking``, the first of ``items`` in other videos, at similarity 0.

    They come from the first k items of each of the first k + 1 videos in
    key order, a table of at most k * (k + 1) rows, which is broadcast.
    """
    first_videos = (items.select("media_id").distinct()
                    .orderBy("media_id").limit(k + 1))
    per_video = Window.partitionBy("media_id").orderBy("start_ms", "end_ms")
    heads = (items.join(first_videos, "media_id")
             .withColumn("_r", F.row_number().over(per_video))
             .filter(F.col("_r") <= k)
             .select(*[F.col(c).alias(f"nb_{c}") for c in KEYS]))
    return (asking.select(*KEYS).join(F.broadcast(heads), F.col("media_id") != F.col("nb_media_id"))
            .withColumn("similarity", F.lit(0.0)))


def _first_of_direction(items: DataFrame, k: int) -> DataFrame:
    """Per direction, the first k items of each of the first k + 1 videos: all that an answer can name."""
    in_video = Window.partitionBy("vec", "media_id").orderBy("start_ms", "end_ms")
    in_direction = Window.partitionBy("vec").orderBy("media_id")
    return (items.withColumn("_item", F.row_number().over(in_video)).filter(F.col("_item") <= k)
            .withColumn("_video", F.dense_rank().over(in_direction)).filter(F.col("_video") <= k + 1)
            .drop("_video"))


def _answers_of_repeats(repeats: DataFrame, firsts: DataFrame, found: DataFrame, dim: int) -> DataFrame:
    """Candidates of items that were not searched for, from those of the same direction.

    These are the first items of that direction in other videos, and what the first
    one of the item's own video found.
    """
    named = firsts.select("vec", *[F.col(c).alias(f"nb_{c}") for c in KEYS])
    same = repeats.join(named, "vec").filter(F.col("media_id") != F.col("nb_media_id")) \
        .select(*KEYS, *NB_KEYS, dot_fixed(F.col("vec"), F.col("vec"), dim).alias("similarity"))
    own = firsts.filter(F.col("_item") == 1).join(found, KEYS).select("vec", "media_id", *NB_KEYS, "similarity")
    return same.unionByName(repeats.join(own, ["vec", "media_id"]).select(*KEYS, *NB_KEYS, "similarity"))


def similar_segments(items: DataFrame, k: int = 5, tables: int = 24, cell_size: int = 2048,
                     seed: int = 17, dim: int = 16) -> DataFrame:
    """Top ``k`` most similar items of other videos for every item (approximate).

    ``items``: media_id, start_ms, end_ms, image_vec.  Ties rank by the
    neighbour's media_id, start_ms, end_ms.  Zero vectors have similarity 0
    to every item.  Up to ``cell_size`` items, the answer is exact.
    """
    # The items feed several branches below: computed once into the shared folder.
    raw = items.select(*KEYS, F.col("image_vec").cast("array<double>").alias("vec")) \
        .withColumn("_norm", norm(F.col("vec")))
    base = materialize(raw.withColumn("vec", F.when(F.col("_norm") > 0, F.transform(
        "vec", lambda x: F.round(x / F.col("_norm"), DIGITS) + F.lit(0.0))).otherwise(F.col("vec"))))
    if base.filter(F.size("vec") != dim).limit(1).count():
        raise ValueError(f"every image vector must have {dim} values")
    nonzero = base.filter(F.col("_norm") > 0).drop("_norm")
    # Every item goes to many cells.  There it is a number, which follows the order of the
    # keys, with its vector as whole billionths.
    firsts = materialize(_first_of_direction(nonzero, k).orderBy(*KEYS).withColumn("item", F.monotonically_increasing_id()))
    n_items = firsts.count()

    rng = np.random.default_rng(seed)
    searched = firsts.select("item", F.min("item").over(Window.partitionBy("media_id")).alias("video"), "vec")
    whole = F.transform("vec", lambda x: F.when(~F.isnan(x), F.round(x * 10**DIGITS).cast("int"))).alias("vec")
    if n_items <= cell_size:
        cells = [searched.select("item", "video", whole, F.lit(0).alias("t"), F.lit(0).cast("long").alias("c"))]
    else:
        bits = math.ceil(math.log2(n_items / cell_size))
        codes = _cell_codes(F.col("vec"), rng.standard_normal((tables, bits, dim)))
        coded = materialize(searched.select("item", "video", whole, codes.alias("codes")))
        cells = _halved(coded.select("item", "video", "vec", F.posexplode("codes").alias("t", "c")), cell_size, tables, dim, rng)
    every = cells[0]
    for more in cells[1:]:
        every = every.unionByName(more)
    pairs = every.groupBy("t", "c").applyInPandas(lambda cell: _best_in_cell(cell, k), CELL_SCHEMA)
    names = firsts.select("item", *KEYS)
    found = _top_k(pairs, k, ["item"], ["nb_item"]).join(names, "item").join(names.toDF("nb_item", *NB_KEYS), "nb_item") \
        .select(*OUT_COLUMNS)

    if n_items < nonzero.count():
        found = materialize(found)
        repeats = nonzero.join(firsts.select(*KEYS), KEYS, "left_anti")
        found = found.unionByName(_top_k(_answers_of_repeats(repeats, firsts, found, dim), k))
    zero = base.filter(F.col("_norm") == 0)
    if zero.isEmpty():
        return found.select(*OUT_COLUMNS)
    found = materialize(found)
    served = found.filter(F.col("similarity") > 0).groupBy(*KEYS).agg(F.count("*").alias("_n")).filter(F.col("_n") >= k)
    short = nonzero.join(served, KEYS, "left_anti")
    found = _top_k(found.drop("rank").unionByName(_first_of_others(short, zero, k)), k)
    return found.unionByName(_top_k(_first_of_others(zero, base, k), k)).select(*OUT_COLUMNS)
