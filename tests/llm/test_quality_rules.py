"""Quality rules: counts against brute force, limits that follow the group, odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelscope.llm.quality_rules import judge_by_rules

DOCS = "doc_id long, text string, lang string, source string"
# Made up for the test: nulls, blanks, repeated runs and lines, repeated rows, a very long text.
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t\n", "en", None), (None, "word " * 30, "de", "a"),
       (4, "a b c d e f g h " * 3, "en", "a"), (5, "x y\nx y\n \n \nx y ", "en", "b"), (5, "x y\nx y\n \n \nx y ", "en", "b"),
       (6, "one & two | <three>\x0b#4 5 \U0001F600", None, "b"), (7, " ".join(f"w{i % 9000}" for i in range(60_000)), "en", "a"),
       (8, "a b c d e f g h a b c d e f g", "en", "a"), (9, "q " * 8, "en", "a"), (10, "q " * 9, "en", "a")]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, hit = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            hit.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


@pytest.mark.parametrize("source", ["odd", "table"])
def test_counts_equal_brute_force(spark, small_dir, source):
    docs = spark.createDataFrame(ODD, DOCS) if source == "odd" else spark.read.parquet(f"{small_dir}/documents.parquet")
    # Other columns may have the names that the job uses itself.
    docs = docs.withColumn("id", F.lit("clash")).withColumn("group", F.lit(0)).withColumn("n_words", F.lit(-1))
    found = judge_by_rules(docs).collect()
    expected = Counter((r.doc_id, *counted(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_empty_table(spark):
    assert judge_by_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_limits_follow_the_group(spark):
    """A source of price lists keeps its symbols; the same text elsewhere is rejected."""
    plain = [" ".join(f"word{(7 * i + j) % 97}" for j in range(40)) for i in range(300)]
    priced = [" ".join(f"${(7 * i + j) % 97} word{j}" for j in range(20)) for i in range(300)]
    rows = [(i, t, "en", "prose") for i, t in enumerate(plain)] + [(1000 + i, t, "en", "prices") for i, t in enumerate(priced)]
    rows += [(5000, priced[0], "en", "prose"), (5001, priced[1], "en", "seen once")]
    found = {r.doc_id: r for r in judge_by_rules(spark.createDataFrame(rows, DOCS), min_rows=100).collect()}
    assert all(found[i].kept for i in range(300)) and all(found[1000 + i].kept for i in range(300))
    assert not found[5000].kept and found[5000].failed_rules == ["symbols_per_word"]
    # A small source is judged by its whole language, half of which are price lists.
    assert found[5001].kept


def test_bad_documents_are_rejected_and_good_ones_stay(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = judge_by_rules(spark.read.parquet(f"{mid_dir}/documents.parquet")).join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.where("n_words >= 20").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1
