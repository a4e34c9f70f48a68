"""Clock times end with their last digit; merging the same labels again changes nothing; ranks have no gaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscope.functions.ranking import row_rank
from reelscope.functions.timecode import parse_clock_ms
from reelscope.operators.annotations import curated_from_submissions, merge_segment_labels


def test_clock_rejects_a_trailing_newline(spark):
    rows = spark.createDataFrame([("0:00:05\n",), ("0:00:05",)], "t string")
    assert [r[0] for r in rows.select(parse_clock_ms(F.col("t"))).collect()] == [None, 5000]


def test_label_merge_is_repeatable(spark):
    new = spark.createDataFrame([("v", 0, 5, "ACE", 1), ("v", 0, 6, "ACE", 2)],
                                "media_id string, start_ms bigint, end_ms bigint, label string, ann_id bigint") \
        .withColumn("submitted_at", F.timestamp_seconds("ann_id"))
    once = curated_from_submissions(new)
    again = merge_segment_labels(once, new).first()
    assert (again.versions, again.ann_id, again.conflict) == (2, 2, True) == (
        once.first().versions, once.first().ann_id, once.first().conflict)


def test_ranks_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = row_rank(spark.range(300_000).select(F.xxhash64("id").alias("k")), "k")
        assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 0, 299_999)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
