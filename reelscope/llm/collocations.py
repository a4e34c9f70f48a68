"""Phrases whose words occur together more often than apart, counted in tiles of ranked word pairs."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.stored import stored
from reelscope.session import task_slots

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"  # no byte of UTF-8 text
_BYTES = bytes(255 if b in PIECE_ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))

CHUNK_BYTES = 4_000_000   # a longer text is split into words part by part
TILE = 1024               # a tile counts the pairs of 1024 x 1024 neighbouring ranks
CORNER = 8                # tiles to each side that can be dense: those of the most frequent words


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from -1 on, compressed; their bytes are sorted by place, since the high ones are mostly 0."""
    planes = (np.asarray(numbers, dtype=np.int64) + 1).view(np.uint8).reshape(-1, 8).T
    return zlib.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel() - 1


def text_words(text: str | None) -> Iterator[list[bytes]]:
    """The text's words, lower-cased, with ``END`` wherever a piece ends, in lists of bounded size."""
    data = (text or "").encode("utf-8", "replace").translate(_BYTES)
    start = 0
    while start < len(data):
        cut = data.find(b" ", start + CHUNK_BYTES)
        stop = len(data) if cut < 0 else cut
        yield data[start:stop].replace(END, b" \xff ").split()
        start = stop
    yield [END]


def word_blocks(batches: Iterator[pd.DataFrame], block_words: int) -> Iterator[pd.DataFrame]:
    """Blocks of texts in one language: the different words, how often each occurs, and the texts as word numbers."""
    numbers, streams, sizes = {}, defaultdict(list), defaultdict(int)

    def block(lang: str) -> pd.DataFrame:
        stream, words = np.concatenate(streams.pop(lang)), numbers.pop(lang)
        return pd.DataFrame({"block": [random.getrandbits(63)], "lang": [lang], "size": [sizes.pop(lang)],
                             "n": [int(np.count_nonzero(stream))], "words": [zlib.compress(b" ".join(words), 1)],
                             "counts": [pack(np.bincount(stream, minlength=len(words)))], "stream": [pack(stream)]})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in numbers:
                numbers[lang] = defaultdict(count(1).__next__, {END: 0})
            for words in text_words(text):
                streams[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                sizes[lang] += len(words)
            if sum(sizes.values()) > block_words:
                yield block(max(sizes, key=sizes.get))
    for lang in list(sizes):
        yield block(lang)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of numbers and how often each occurs.

    Numbers are frequency ranks, so common pairs crowd into the tiles of the lowest ranks.
    A crowded tile is counted by address, one counter per cell; all other pairs are sorted.
    """
    if not len(first):
        return first, second, first
    low_1, low_2 = int(first.min()), int(second.min())
    row, col = (first - low_1) // TILE, (second - low_2) // TILE
    corner = (row < CORNER) & (col < CORNER)
    tile = np.where(corner, row * CORNER + col, CORNER * CORNER)
    sizes = np.bincount(tile, minlength=CORNER * CORNER + 1)
    found, sparse = [], tile == CORNER * CORNER
    for number, size in enumerate(sizes[:-1]):
        inside = tile == number if size else None
        if size * 32 < TILE * TILE:
            if size:
                sparse |= inside
            continue
        top, left = low_1 + number // CORNER * TILE, low_2 + number % CORNER * TILE
        cells = np.bincount((first[inside] - top) * TILE + second[inside] - left)
        used = np.flatnonzero(cells)
        found.append((top + used // TILE, left + used % TILE, cells[used]))
    first, second = first[sparse], second[sparse]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0)][:len(first)])
    found.append((first[starts], second[starts], np.diff(np.r_[starts, len(first)])))
    return tuple(np.concatenate(part) for part in zip(*found))


def block_ranks(row) -> tuple[np.ndarray, np.ndarray]:
    """A block's phrases by their first word, and its words; phrases of one word are the words."""
    words = unpack(row.stream)
    return words if row.phrases is None else unpack(row.phrases), words


def only_extendable(phrases: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and words of a block where a phrase of ``length`` words has a frequent word behind it; the rest is one gap."""
    starts = np.flatnonzero((phrases[:max(0, len(words) - length)] >= 0) & (words[length:] >= 0))
    starting = np.full(len(words), -1)
    starting[starts] = phrases[starts]
    needed = np.zeros(len(words), dtype=bool)
    for place in range(length + 1):
        needed[starts + place] = True
    kept = needed | np.r_[True, needed[:-1]]
    return starting[kept], np.where(needed, words, -1)[kept]


def neighbours(phrases: np.ndarray, words: np.ndarray, length: int, block_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, and there the phrase of ``length`` words and the word behind it, both frequent; part by part."""
    for start in range(0, max(0, len(words) - length), block_words):
        stop = min(start + block_words, len(words) - length)
        first, second = phrases[start:stop], words[start + length:stop + length]
        places = np.flatnonzero((first >= 0) & (second >= 0))
        yield places + start, first[places], second[places]


def by_bucket(row, buckets: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A block's entries as one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    used, starts = np.unique(buckets[order], return_index=True)
    parts = {name: [part for part in np.split(values[order], starts[1:])] for name, values in columns.items()}
    return pd.DataFrame({"lang": row.lang, "bucket": used, "block": row.block} | {
        name: [zlib.compress(b" ".join(part), 1) if part.dtype == object else pack(part) for part in values]
        for name, values in parts.items()})


def word_entries(batches: Iterator[pd.DataFrame], n_buckets: int) -> Iterator[pd.DataFrame]:
    """Each block's words with their numbers there, sent to the bucket that owns the word."""
    for batch in batches:
        for row in batch.itertuples():
            words = np.array([None, *zlib.decompress(row.words).split(b" ")[1:]], dtype=object)[1:]
            if len(words):
                owner = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_buckets
                yield by_bucket(row, owner, name=words, first=np.arange(1, len(words) + 1), times=unpack(row.counts)[1:])


def pair_entries(batches: Iterator[pd.DataFrame], n_buckets: int, length: int, block_words: int) -> Iterator[pd.DataFrame]:
    """Each block's pairs of a phrase of ``length`` words and the next word, sent to the bucket that owns the pair."""
    for batch in batches:
        for row in batch.itertuples():
            for _, first, second in neighbours(*block_ranks(row), length, block_words):
                first, second, times = count_pairs(first, second)
                if len(first):
                    mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
                    owner = ((mixed >> np.uint64(29)) % np.uint64(n_buckets)).astype(np.int64)
                    yield by_bucket(row, owner, first=first, second=second, times=times)


SETTLED = {"lang": "string", "id": "long", "times": "long", "first": "long", "second": "long", "word": "string",
           "block": "long", "firsts": "binary", "seconds": "binary", "ids": "binary"}


def as_settled(rows: pd.DataFrame) -> pd.DataFrame:
    """Phrases and answers to blocks in one form; what a row doesn't have is null."""
    whole = {name: rows[name] if name in rows else pd.Series(None, rows.index, dtype=object) for name in SETTLED}
    return pd.DataFrame({name: values.astype("Int64") if SETTLED[name] == "long" else values for name, values in whole.items()})


def settle(min_times: int, n_buckets: int, answer: bool):
    """Sum a bucket's entries over all blocks, rank the frequent ones, and tell each block the ranks of its own.

    Buckets are drawn by hash, so the r-th most frequent entry of one of N buckets stands near
    place r N of all: that is its rank, found without sorting the whole table.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, bucket = key
        firsts, times = [unpack(part) for part in rows["first"]], np.concatenate([unpack(part) for part in rows["times"]])
        first = np.concatenate(firsts)
        if "name" in rows:
            second = np.zeros(len(first), np.int64)
            entry, names = pd.factorize(np.array([w for part in rows["name"] for w in zlib.decompress(part).split(b" ")], dtype=object))
        else:
            second, names = np.concatenate([unpack(part) for part in rows["second"]]), None
            order = np.lexsort((second, first))
            fresh = np.r_[True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]
            entry = np.empty(len(first), np.int64)
            entry[order] = np.cumsum(fresh) - 1
        totals = np.bincount(entry, weights=times).astype(np.int64)
        frequent = np.flatnonzero(totals >= min_times)
        frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
        ids = np.full(len(totals), -1)
        ids[frequent] = np.arange(len(frequent)) * n_buckets + bucket
        sample = np.empty(len(totals), np.int64)
        sample[entry] = np.arange(len(entry))
        found = pd.DataFrame({"lang": lang, "id": ids[frequent], "times": totals[frequent], "first": first[sample[frequent]],
                              "second": second[sample[frequent]],
                              "word": None if names is None else [names[i].decode() for i in frequent]})
        if not answer:
            return as_settled(found)
        told, given = ids[entry], np.cumsum([0, *map(len, firsts)])
        parts = [(block, np.flatnonzero(told[a:b] >= 0) + a) for block, a, b in zip(rows["block"], given, given[1:])]
        answers = pd.DataFrame([(block, pack(first[at]), pack(second[at]), pack(told[at])) for block, at in parts if len(at)],
                               columns=["block", "firsts", "seconds", "ids"])
        return pd.concat([as_settled(found), as_settled(answers)])
    return run


def ranked_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a block's word numbers by ranks; -1 stands for rare words and the ends of pieces."""
    for batch in batches:
        for row in batch.itertuples():
            stream = unpack(row.stream)
            ranks = np.full(int(stream.max()) + 1, -1)
            for part in row.known:
                ranks[unpack(part["firsts"])] = unpack(part["ids"])
            _, words = only_extendable(ranks[stream], ranks[stream], 1)
            yield pd.DataFrame({"block": [row.block], "lang": [row.lang], "stream": [pack(words)], "phrases": [None]})


def ranked_phrases(batches: Iterator[pd.DataFrame], length: int, block_words: int) -> Iterator[pd.DataFrame]:
    """Replace each phrase of ``length`` words by the frequent phrase one word longer that starts there, or -1."""
    for batch in batches:
        for row in batch.itertuples():
            phrases, words = block_ranks(row)
            first, second, ids = (np.concatenate([unpack(part[name]) for part in row.known]) for name in ("firsts", "seconds", "ids"))
            firsts, rows = np.unique(first, return_inverse=True)
            seconds, cols = np.unique(second, return_inverse=True)
            keys = rows * len(seconds) + cols
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            longer = np.full(len(words), -1)
            for places, first, second in neighbours(phrases, words, length, block_words):
                i, j = (np.searchsorted(known, given).clip(max=len(known) - 1) for known, given in ((firsts, first), (seconds, second)))
                at = np.searchsorted(keys, i * len(seconds) + j).clip(max=len(keys) - 1)
                same = (firsts[i] == first) & (seconds[j] == second) & (keys[at] == i * len(seconds) + j)
                longer[places[same]] = ids[at[same]]
            longer, words = only_extendable(longer, words, length + 1)
            yield pd.DataFrame({"block": [row.block], "lang": [row.lang], "stream": [pack(words)], "phrases": [pack(longer)]})


def frequent_phrases(docs: DataFrame, lang_col: str, text_col: str, max_words: int, min_times: int,
                     block_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, words, times) that occur ``min_times`` or more, and per language the number of words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    blocks = stored(texts.mapInPandas(partial(word_blocks, block_words=block_words), "block long, lang string, size long, n long, "
                                      "words binary, counts binary, stream binary"))
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    # A bucket holds about as many entries as a block, however large the collection is.
    n_buckets = max(task_slots(docs.sparkSession), size // block_words)
    sent = "lang string, bucket long, block long, first binary, times binary"

    def settled(entries: DataFrame, answer: bool) -> DataFrame:
        return stored(entries.groupBy("lang", "bucket").applyInPandas(settle(min_times, n_buckets, answer),
                                                                          ", ".join(map(" ".join, SETTLED.items()))))

    def told(blocks: DataFrame, found: DataFrame) -> DataFrame:
        known = found.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("firsts", "seconds", "ids")).alias("known"))
        return blocks.join(known, "block")

    found = settled(blocks.select("block", "lang", "words", "counts").mapInPandas(
        partial(word_entries, n_buckets=n_buckets), f"{sent}, name binary"), True)
    level = found.where("block is null").select("lang", "id", F.array("word").alias("words"), "times")
    single, phrases = level, level.select("lang", "words", "times")
    shape = "block long, lang string, stream binary, phrases binary"
    blocks = stored(told(blocks.select("block", "lang", "stream"), found).mapInPandas(ranked_words, shape))
    for length in range(1, max_words):
        more = length + 1 < max_words
        found = settled(blocks.mapInPandas(partial(pair_entries, n_buckets=n_buckets, length=length, block_words=block_words),
                                           f"{sent}, second binary"), more)
        level = found.where("block is null").select("lang", "id", "times", "first", "second") \
            .join(level.select("lang", F.col("words").alias("start"), F.col("id").alias("first")), ["lang", "first"]) \
            .join(single.select("lang", F.col("words").alias("end"), F.col("id").alias("second")), ["lang", "second"]) \
            .select("lang", "id", F.concat("start", "end").alias("words"), "times")
        phrases = phrases.unionByName(level.select("lang", "words", "times"))
        if more:
            blocks = stored(told(blocks, found).mapInPandas(
                partial(ranked_phrases, length=length, block_words=block_words), shape))
    return phrases, totals


def exact_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), with products of more than 64 bits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def mine_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 3, min_times: int = 10,
                      top: int = 2000, absorb_percent: int = 50, block_words: int = 1_000_000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts become streams of word ranks.  Neighbouring ranks are counted in tiles (see
    :func:`count_pairs`); pairs that occur ``min_times`` or more are ranked in turn, take the
    place of their words, and are counted with the word behind them, and so on up to
    ``max_words``.  Blocks of about ``block_words`` words count their own words and pairs
    first; buckets of about as many entries add them up and tell the blocks the ranks, so no
    task holds a whole table, and a common word is one entry per block.

    A phrase is scored by how often it occurs (``a``) against the parts before and after a
    cut (``l``, ``r``): a a / (l r), in millionths; the weakest cut counts, the first of equal
    ones.  A phrase goes if a longer one around it occurs at least ``absorb_percent`` percent
    as often.  ``n`` is the language's number of words.

    Returns lang, rank, phrase, a, l, r, n and score.  A null language is ``und``; null and
    empty texts have no words; repeated rows count each time; no frequent phrases give an
    empty result; other columns are ignored.
    """
    found, totals = frequent_phrases(docs, lang_col, text_col, max_words, min_times, block_words)
    found = stored(found)
    phrases = found.where(F.size("words") > 1).withColumnRenamed("times", "a")
    parts = found.select("lang", F.col("words").alias("part"), "times")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for name, part in (("l", F.expr("slice(words, 1, cut)")), ("r", F.expr("slice(words, cut + 1, size(words))"))):
        cuts = cuts.withColumn("part", part).join(parts.withColumnRenamed("times", name), ["lang", "part"]).drop("part")
    scored = cuts.withColumn("score", exact_score(F.col("a"), F.col("l"), F.col("r"))).groupBy("lang", "words", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("lang", "words", "a", "weakest.*")
    # Every shorter phrase inside each phrase, with the greatest count of a phrase around it.
    inner = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1))) \
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))) \
        .groupBy("lang", F.expr("slice(words, start, size)").alias("words")).agg(F.max("a").alias("around"))
    kept = scored.join(inner, ["lang", "words"], "left") \
        .where(F.col("around").isNull() | (100 * F.col("around") < absorb_percent * F.col("a"))) \
        .withColumn("phrase", F.concat_ws(" ", "words"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
