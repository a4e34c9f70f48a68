"""Collocations against a brute-force count, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm.collocations import count_pairs, exact_score, mine_collocations, neighbours, only_extendable

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, max_words, min_times, top):
    times, totals = {}, Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    times.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    found = []
    for lang, f in times.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_times}
        around = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * around[p] >= 50 * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("max_words,min_times,block", [(3, 10, 1_000_000), (3, 2, 500), (4, 3, 5_000), (2, 4, 700)])
def test_phrases_equal_brute_force(spark, small_dir, max_words, min_times, block):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text")
    # Made up for the test: null and empty texts, no language, odd separators, overlapping repeats, a long text.
    more = [(None, "New York City\tNew  York, new york!\x0bNEW YORK " * 12), ("en", None), ("en", ""), ("xx", " . "),
            ("xx", "a a a a a a a a a a a a a a"), ("xx", "Ä b c \x00 Ä b c \x00 " * 20), ("yy", "one two " * 30_000)]
    docs = docs.union(spark.createDataFrame(more, docs.schema)).withColumn("words", F.lit("clash")).withColumn("id", F.lit(0))
    found = mine_collocations(docs, max_words=max_words, min_times=min_times, top=300, block_words=block)
    assert sorted(map(tuple, found.collect())) == brute([(r.lang, r.text) for r in docs.collect()], max_words, min_times, 300)


def test_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_collocations(spark.createDataFrame([("en", "just once")], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.geometric(p, 300_000), 10**7) + 50 for p in (0.01, 0.0005))
    second[:1000] = rng.integers(10**10, 10**11, 1000)
    found = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, count_pairs(first, second)))}
    assert found == Counter(zip(first.tolist(), second.tolist()))


@pytest.mark.parametrize("length", [1, 2, 3])
def test_gaps_are_closed_without_new_neighbours(length):
    rng = np.random.default_rng(length)
    for _ in range(200):
        words, phrases = (np.where(rng.random(60) < 0.6, rng.integers(0, 9, 60), -1) for _ in range(2))
        phrases = words if length == 1 else np.where([all(words[i:i + length] >= 0) for i in range(60)], phrases, -1)
        pairs = lambda p, w: Counter((int(a), int(b)) for _, x, y in neighbours(p, w, length, 25) for a, b in zip(x, y))
        shorter = only_extendable(phrases, words, length)
        assert pairs(*shorter) == pairs(phrases, words) and len(shorter[1]) <= 60
        if length == 1:
            assert pairs(shorter[1], shorter[1]) == pairs(words, words)


def test_scores_beyond_64_bits(spark):
    a, left, right = 4 * 10**14 + 1, 6 * 10**14 + 7, 9 * 10**14 + 11
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(exact_score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * a * a // (left * right)
