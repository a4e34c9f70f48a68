"""The stages of the document pipeline judge rows, whatever their ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int, score double"


def prose(seed):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "li", "mo", "ter", "sun") for b in ("ka", "ne", "rid", "to", "ven", "s")]
    return " ".join(draw.choice(words) for _ in range(60)) + "."


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Made up for the test: one benchmark item, and the labels of the given documents."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", prose("benchmark"))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", "x", 1, None) for i, t in rows], SCHEMA)


def left(stage, spark, rows, folder):
    out = stage(spark, rows_of(spark, rows), folder)
    assert out.columns == SCHEMA.replace(",", "").split()[::2]
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_identical_texts_leave_one_row(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(None, a), (None, a), (None, b), (5, b), (4, b), (4, b), (4, c), (7, None), (6, "")]
    assert left(corpus_pipeline.one_of_each_text, spark, rows, folder) == \
        sorted([(None, a), (4, b), (4, c), (6, "")], key=str)


def test_near_copies_leave_one_row(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(None, a), (None, a + " End."), (3, b), (2, b + " End."), (2, c), (2, c), (8, None), (9, None)]
    got = left(corpus_pipeline.one_of_each_class, spark, rows, folder)
    assert [r for r in got if r[0]] == sorted([(2, b + " End."), (2, c), (8, None), (9, None)], key=str)
    assert len(got) == 5


def test_benchmark_text_goes_whatever_its_id(spark, folder):
    bad, good = "Intro. " + prose("benchmark"), prose(4)
    rows = [(None, bad), (None, good), (1, bad), (1, good), (2, None), (2, None)]
    assert left(corpus_pipeline.free_of_benchmarks, spark, rows, folder) == \
        sorted([(None, good), (1, good), (2, None), (2, None)], key=str)


def test_quality_is_judged_by_row(spark, folder, small_dir):
    known = spark.read.parquet(f"{small_dir}/documents.parquet").join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    one = {q: known.where(F.col("quality") == q).orderBy("doc_id").first().text for q in (0, 1)}
    docs = known.select("doc_id", "text", "lang", "source")
    # Made up for the test: a good and a bad text under one id, and both without any.
    odd = spark.createDataFrame([(i, one[q], "en", "odd") for i in (None, -1) for q in (0, 1)], docs.schema)
    out = corpus_pipeline.good_quality(spark, docs.unionByName(odd), folder).where("source = 'odd'").collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(-1, one[1]), (0, one[1])]


def test_mixture_draws_rows(spark, folder):
    rows = [(i % 50 or None, prose(i)) for i in range(400)]
    out = corpus_pipeline.mixed_to_targets(spark, rows_of(spark, rows), folder)
    drawn = [(r.doc_id, r.text) for r in out.collect()]
    assert len(drawn) == len(set(drawn)) and set(drawn) <= set(rows) and 120 < len(drawn) < 280


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_empty_table(spark, folder, stage):
    assert stage(spark, rows_of(spark, []), folder).count() == 0


def test_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "sample_weight"]
    assert 0 < out.count() < docs.count() and out.select("doc_id").join(docs, "doc_id", "left_anti").isEmpty()
