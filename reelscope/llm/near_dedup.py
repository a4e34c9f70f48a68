"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.arrays import FACTOR, lay_out, mixed, portions, window_codes, words
from reelscope.llm.components import connected_components
from reelscope.llm.stored import stored

SMALL_BUCKET = 24   # members whose pairs are all compared at once
CENTRES = 64        # most central members that all others are compared with before any of them leads
BLOCK = 250_000     # shingles on each side of one comparison in a large bucket
MARKS = 1 << 25     # bits that stand for the ids of documents whose shingles are compared
DRAW = np.uint64(0xA0761D6478BD642F)


def shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every different run of ``width`` words.

    A text with fewer words has one shingle, of all its words.
    """
    found = words(lay_out(texts))
    code = window_codes(found.code, width)
    doc = found.doc[:len(code)]
    whole = doc == found.doc[width - 1:]
    code, doc = code[whole], doc[whole]
    count = np.bincount(found.doc, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        begin = np.cumsum(count) - count
        own = [window_codes(found.code[begin[i]:begin[i] + count[i]], int(count[i]))[0] for i in short]
        code, doc = np.concatenate([code, np.array(own, dtype=np.uint64)]), np.concatenate([doc, short])
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])])) if len(code) else order
    return doc[new], code[new], np.diff(np.append(new, len(code)))


def signatures(doc: np.ndarray, code: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """ProbMinHash: for each register of each document, the element that arrives there first.

    An element of weight w arrives at random registers at the times of a Poisson
    process of rate w.  Two documents agree on a register with a probability equal to
    their probability Jaccard similarity.  An element stops once its next arrival
    would be later than the latest first arrival of its document.
    """
    first = np.full(n_docs * size, np.inf)
    holder = np.zeros(n_docs * size, dtype=np.uint64)
    time, turn, many = np.zeros(len(doc)), 0, 1
    while len(doc):
        draw = np.arange(turn, turn + many, dtype=np.uint64) * FACTOR
        luck = mixed(code[:, None] + draw)
        wait = -np.log1p((luck >> np.uint64(11)) * -2.0**-53) / weight[:, None]
        arrival = time[:, None] + np.cumsum(wait, axis=1)
        place = doc[:, None] * size + (mixed(luck + DRAW) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place.ravel(), arrival.ravel())
        won = arrival == first[place]
        holder[place[won]] = np.broadcast_to(code[:, None], place.shape)[won]
        time, turn = arrival[:, -1], turn + many
        on = time < first.reshape(n_docs, size).max(axis=1)[doc]
        doc, code, weight, time = doc[on], code[on], weight[on], time[on]
        many = min(64, max(1, 100_000 // max(1, len(doc))))
    return holder.reshape(n_docs, size)


def links_of_leaders(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the leaders and the other rows of a block, one for each leader and class.

    Columns: node, label (its class so far), leads and set.  The others are listed by
    shingle, so a leader meets only those with which it shares one.
    """
    leaders, others = frame[frame["leads"]], frame[~frame["leads"]]
    node, label, sets = others["node"].to_numpy(), others["label"].to_numpy(), others["set"].tolist()
    size = np.array([len(s) for s in sets], dtype=np.int64)
    code, owner = np.concatenate([*sets, np.zeros(0, dtype=np.int32)]), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    found = []
    for one, own, its in zip(leaders["node"], leaders["label"], leaders["set"]):
        low, high = np.searchsorted(code, its), np.searchsorted(code, its, side="right")
        many = high - low
        at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        common = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero((common >= similarity * (len(its) + size - common)) & (label != own))
        _, first = np.unique(label[near], return_index=True)
        found += [(one, other) for other in node[near[first]]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, and a small share of the others.

    Ids become bits of a broadcast table of bounded size, so rows with long texts are
    picked where they are instead of being shuffled for a join.
    """
    place = f"pmod(xxhash64(id), {MARKS}L)"
    word, bit = F.expr(f"{place} div 64").alias("word"), f"int({place} % 64)"
    marks = ids.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    return rows.select("*", word).join(F.broadcast(marks), "word").where(f"getbit(bits, {bit}) = 1").select(*rows.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    width: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """Give every document the class of near-duplicates that it belongs to.

    Documents are linked when the Jaccard similarity of their shingles (runs of
    ``width`` words) is at least ``similarity``; a class is everything that links
    connect.  Signatures only propose pairs, and the shingles themselves decide.
    A document that repeats shingles has a second signature in which each counts once, so
    a line that only one of two copies repeats does not keep them apart.

    Documents with the same shingles count as one from the start.  The members of a
    bucket are first compared with its most central one, the one that shares most buckets,
    which settles most.  Where several classes are left, a small bucket compares members of
    different classes.  A large one compares all with its most central members, and then
    with every member outside its main class, in blocks of bounded size.

    Returns one row per input row: id, ``class_id`` (the smallest id of its class) and
    ``kept`` (it has that id).  A text without words, or with a null id, is alone.
    """
    rows_in = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows_in.where("id is not null")

    def band_keys(doc: np.ndarray, code: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
        held = signatures(doc, code, weight, n_docs, bands * rows)
        return np.stack([window_codes(held[:, b * rows:(b + 1) * rows].ravel(), rows)[::rows]
                         for b in range(bands)], axis=1).view(np.int64)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts):
                doc, code, count = shingles(texts[lo:hi], width)
                keys = list(band_keys(doc, code, 1 + np.log(count), hi - lo))
                again = np.unique(doc[count > 1])
                if len(again):
                    its = np.isin(doc, again)
                    plain = band_keys(np.searchsorted(again, doc[its]), code[its], np.ones(its.sum()), len(again))
                    for i, more in zip(again, plain):
                        keys[i] = np.concatenate([keys[i], more])
                some = np.unique(doc)
                same = np.zeros((2, hi - lo), dtype=np.uint64)
                np.add.at(same[0], doc, mixed(code))
                np.add.at(same[1], doc, mixed(code + DRAW))
                yield pd.DataFrame({"id": frame["id"].to_numpy()[lo:hi][some],
                                    "one": same[0][some].view(np.int64), "two": same[1][some].view(np.int64),
                                    "keys": pd.Series([keys[i] for i in some], dtype=object)})

    signed = stored(known.mapInPandas(sign, "id long, one long, two long, keys array<long>"))
    same = signed.groupBy("one", "two").agg(F.min("id").alias("node"), F.min_by("keys", "id").alias("keys"))
    same = stored(same)
    buckets = same.select("node", "keys", F.posexplode("keys").alias("at", "key")) \
        .where(f"at < {bands} or key != get(keys, at - {bands})").select("node", (F.col("at") % bands).alias("band"), "key")
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(sizes, ["band", "key"]).select("band", "key", "n", "node"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for lo, hi in portions(texts):
                doc, code, _ = shingles(texts[lo:hi], width)
                edge = np.searchsorted(doc, np.arange(hi - lo + 1))
                yield pd.DataFrame({"node": frame["id"].to_numpy()[lo:hi],
                                    "set": pd.Series([code[a:b].view(np.int32)[::2] for a, b in zip(edge[:-1], edge[1:])],
                                                      dtype=object)})

    wanted = members.select(F.col("node").alias("id"))
    sets = stored(possibly_among(known, wanted).mapInPandas(read, "node long, set array<int>").dropDuplicates(["node"]))

    def linked(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("set_a", "set_b"))
        return stored(
            pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))

    bucket = ["band", "key"]
    centre = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = stored(members.join(centre, "node"))

    def labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of buckets with several classes, with their class and the bucket's main one."""
        named = rows.drop("label", "main").join(groups, "node", "left") \
            .withColumn("label", F.coalesce("component", "node")).drop("component")
        several = named.groupBy(*bucket).agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                             F.max_by("label", F.struct("weight", "node")).alias("main")) \
            .where("low != high").select(*bucket, "main")
        return stored(named.join(several, bucket))

    first = members.groupBy(*bucket).agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    links = linked(members.join(first, bucket).where("node != leader")
                   .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    unsettled = labelled(members, connected_components(links))
    small = unsettled.where(F.col("n") <= SMALL_BUCKET).groupBy(*bucket) \
        .agg(F.sort_array(F.collect_list(F.struct("node", "label"))).alias("of"))
    pairs = small.select("of", F.posexplode("of").alias("at", "x")) \
        .select("x", F.explode(F.slice("of", F.col("at") + 2, SMALL_BUCKET)).alias("y")) \
        .where("x.label != y.label").select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    links = links.unionByName(linked(pairs))

    def linked_in_blocks(leaders: DataFrame, rows: DataFrame) -> DataFrame:
        """Links between leaders and members of other classes in their buckets.

        Both sides are cut into blocks; each block of leaders meets each block of members
        in a group of its own, so a bucket of any size is spread over all tasks.
        """
        sides = [side.select(*bucket, "node", "label", F.lit(leads).alias("leads"))
                 for side, leads in ((leaders, True), (rows, False))]
        both = sides[0].unionByName(sides[1])
        sizes = sets.select("node", F.size("set").alias("size"))
        blocks = stored(both.join(sizes, "node").groupBy(*bucket).agg(
            *[F.ceil(F.sum(F.when(F.col("leads") == leads, F.col("size"))) / BLOCK).alias(name)
              for name, leads in (("n_leading", True), ("n_led", False))]).dropna())

        def blocks_of(number: str, own: Column) -> Column:
            one = F.array(F.pmod(F.xxhash64("node"), F.col(number)))
            return F.explode(F.when(own, one).otherwise(F.sequence(F.lit(0).cast("long"), F.col(number) - 1)))

        return stored(
            both.join(blocks, bucket)
            .withColumn("leading", blocks_of("n_leading", F.col("leads")))
            .withColumn("led", blocks_of("n_led", ~F.col("leads")))
            .join(sets, "node").select(*bucket, "leading", "led", "node", "label", "leads", "set")
            .groupBy(*bucket, "leading", "led")
            .applyInPandas(lambda frame: links_of_leaders(frame, similarity), "a long, b long"))

    large = unsettled.where(F.col("n") > SMALL_BUCKET)
    if not large.isEmpty():
        rank = F.row_number().over(Window.partitionBy(*bucket).orderBy(F.desc("weight"), F.desc("node")))
        links = links.unionByName(linked_in_blocks(large.withColumn("rank", rank).where(F.col("rank") <= CENTRES), large))
        large = labelled(large, connected_components(links))
        links = links.unionByName(linked_in_blocks(large.where("label != main"), large))
    groups = connected_components(links)
    classes = same.select("one", "two", "node").join(groups, "node", "left") \
        .select("one", "two", F.coalesce("component", "node").alias("class_id"))
    of = signed.select("id", "one", "two").join(classes, ["one", "two"]).select("id", "class_id").distinct()
    return rows_in.select("id").join(of, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.col("id").eqNullSafe(F.coalesce("class_id", "id")).alias("kept"))
