"""Repeats, copies and near-copies against brute force, on the given documents and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import near_dedup
from reelscope.llm.arrays import lay_out
from reelscope.llm.blocks import part_edges, standing_in_several
from reelscope.llm.exact_dedup import exact_duplicates
from reelscope.llm.near_dedup import near_duplicates
from reelscope.llm.passage_dedup import remove_repeated_passages
from reelscope.llm.substring_dedup import cut_strings, remove_repeated_substrings, suffix_order

LONG = " ".join(f"w{i}" for i in range(120))
# Made up for the test: nulls, empty and white-space texts, runs, repeated rows and periodic text.
ODD = [(1, None), (2, ""), (3, "  \n "), (4, LONG), (5, LONG), (5, LONG), (6, "x " * 300), (7, "start " + "x " * 90),
       (8, "a b c " * 60), (9, "c a b " * 50 + "end"), (10, "é" * 70), (11, "ü" + "é" * 60), (None, LONG), (12, "a\tb"),
       (13, "a \n b"), (14, LONG.replace("w60 ", "other ") + " tail"), (15, "-" * 200), (16, "-" * 49), (17, "one")]


@pytest.fixture(scope="module", params=["odd rows", "documents", "empty"])
def docs(request, spark, small_dir):
    if request.param == "documents":
        return spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("block", F.lit("clash")) \
        .withColumn("part", F.lit(1)).withColumn("id", F.lit(None).cast("string"))
    return rows if request.param == "odd rows" else rows.limit(0)


def collected(docs):
    last = float("inf")
    return [(last if r.doc_id is None else r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def repeated(rows, width):
    """Per row, which places lie in a window that a row with a smaller id has."""
    first = {}
    for i, s in rows:
        for p in range(len(s) - width + 1):
            w = s[p:p + width]
            first[w] = min(first.get(w, i), i)
    for i, s in rows:
        gone = bytearray(len(s))
        for p in range(len(s) - width + 1):
            if first[s[p:p + width]] < i:
                gone[p:p + width] = b"\1" * width
        yield i, s, gone


def as_rows(found, *columns):
    return sorted(tuple(float("inf") if c == "doc_id" and r[c] is None else r[c] for c in columns) for r in found)


def test_passages(docs):
    rows = [(i, tuple(t.encode().split())) for i, t in collected(docs)]
    expected = sorted((i, len(s), sum(g), hashlib.sha256(b" ".join(w for w, x in zip(s, g) if not x)).hexdigest())
                      for i, s, g in repeated(rows, 50))
    found = remove_repeated_passages(docs).collect()
    assert as_rows(found, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_substrings(docs):
    rows = [(i, t.encode()) for i, t in collected(docs)]
    expected = sorted((i, len(s), sum(g), len(re.findall(b"\1+", bytes(g))),
                       hashlib.sha256(bytes(b for b, x in zip(s, g) if not x)).hexdigest())
                      for i, s, g in repeated(rows, 50))
    found = remove_repeated_substrings(docs).collect()
    assert as_rows(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in collected(docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    expected = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in groups.items() for i in ids)
    found = exact_duplicates(docs, bucket_rows=20).collect()
    assert as_rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def near_classes(rows):
    """The class of each document with words and an id, from all pairs that share a shingle."""
    sets = {}
    for i, t in rows:
        words = t.encode().split()
        if words and i != float("inf"):
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    holders, parent = defaultdict(list), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        common = defaultdict(int)
        for shingle in sets[i]:
            for j in holders[shingle]:
                common[j] += 1
            holders[shingle].append(i)
        for j, n in common.items():
            if n >= 0.8 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def test_near_duplicates(docs):
    classes = near_classes(collected(docs))
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.class_id for r in found if r.doc_id in classes} == classes
    assert all(r.class_id == r.doc_id for r in found if r.doc_id not in classes)


def test_near_duplicates_with_a_repeated_line(spark):
    """Pairs that differ by a line that one of them, or each, repeats many times."""
    rows = []
    for i in range(40):
        text = " ".join(f"w{i}-{k}" for k in range(100))
        line = " ".join(f"x{i}-{k}" for k in range(15)) + " "
        rows += [(2 * i, text + " " + line * (1 if i % 2 else 0)), (2 * i + 1, text + " " + line * 500)]
    classes = near_classes(rows)
    assert len(set(classes.values())) == 40
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes


def test_documents_to_compare_are_picked_where_they_are(spark, capsys):
    docs = spark.range(100_000).withColumn("text", F.lit("some text"))
    wanted = docs.select("id").where("id % 10 = 0")
    found = near_dedup.possibly_among(docs, wanted)
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(id" not in plan
    assert found.where("id % 10 = 0").count() == 10_000
    assert found.count() < 10_500


def test_near_duplicates_in_a_large_group(spark, monkeypatch):
    """Variants of one text, some just too different from all others, compared in several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 3_000)
    draw = random.Random(5)
    rows = []
    for i in range(150):
        words = [f"w{k}" for k in range(150)]
        for k in draw.sample(range(150), draw.choice([1, 2, 3, 4, 5])):
            words[k] = f"x{draw.random()}"
        rows.append((i, " ".join(words)))
    classes = near_classes(rows)
    assert 1 < len(set(classes.values())) < 150
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes


def test_names_of_many_blocks_are_matched_in_one_pass():
    rng = np.random.default_rng(3)
    few = [np.sort(rng.integers(0, 40, size).astype(np.uint64)) for size in (0, 9, 1, 0, 12, 30, 0)]
    together = np.concatenate(few).tolist()
    assert [keys.tolist() for keys in standing_in_several(few)] == \
        [sorted({k for k in keys.tolist() if together.count(k) > 1}) for keys in few]
    many = [np.sort(rng.integers(0, 200_000, 200).astype(np.uint64)) for _ in range(4_000)]
    start = time.process_time()
    standing_in_several(many)
    assert time.process_time() - start < 5  # comparing every block with all names takes minutes


def test_strings_spread_evenly_over_parts():
    rng = random.Random(5)
    strings = cut_strings(lay_out(["".join(rng.choices("abcdefgh ", k=200_000))]), 50)
    sizes = np.diff(part_edges(np.sort(strings.name), 50))
    assert sizes.max() < 2 * sizes.mean()


@pytest.mark.parametrize("width", [8, 9])
def test_suffixes_are_ordered_by_their_first_window(width):
    data = np.random.default_rng(2).integers(0, 3, 2_000).astype(np.uint8) * 120
    order = suffix_order(data, np.arange(len(data) - width + 1), width)
    assert order.tolist() == sorted(range(len(data) - width + 1), key=lambda i: data[i:i + width].tobytes())
