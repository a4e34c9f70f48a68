"""Highlight selection and per-video summaries of predicted segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classes that count as highlights by default: an ace, a clutch round and a
# multi-kill.  Models may have other classes (for example 'none').
HIGHLIGHT_CLASSES = ("ACE", "Clutch", "Multi_K")


def select_highlights(pred: DataFrame, classes=HIGHLIGHT_CLASSES) -> DataFrame:
    """Rows predicted as one of the highlight classes (case-sensitive)."""
    return pred.filter(F.col("pred").isin(*classes))


def highlight_summary(highlights: DataFrame) -> DataFrame:
    """Per video and class: count, video total, a bullet line and the summary.

    The summary lists the video's lines by descending count, ties by class
    name; a video has at most one line per class, so its list is small.
    """
    per = highlights.groupBy("media_id", "pred").agg(F.count(F.lit(1)).alias("n"))
    line = F.concat(F.lit("- "), F.col("n").cast("string"), F.lit("×"), F.col("pred"))
    lines = per.withColumn("line", line)
    videos = (lines.groupBy("media_id")
              .agg(F.sum("n").alias("total"),
                   F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "pred", "line")))
                   .alias("_l"))
              .select("media_id", F.col("total").cast("bigint").alias("total"),
                      F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("summary")))
    return (lines.join(videos, "media_id")
            .select("media_id", "pred", F.col("n").cast("bigint").alias("n"), "total", "line",
                    "summary"))


def detection_agreement(scored: DataFrame, purity: DataFrame,
                        classes=HIGHLIGHT_CLASSES) -> DataFrame:
    """Per video, how predictions on fixed segments line up with the labels.

    ``scored``: media_id, segment_id, pred (every scored segment).
    ``purity``: the label shares of :func:`segment_label_purity`.  A segment
    is labelled when some label covers part of it; its main label is the one
    with the largest share, ties to the smaller label.  Counts per video:
    scored segments, labelled ones, ones predicted as a highlight class,
    predicted highlights that are labelled, and segments whose prediction
    equals their main label.
    """
    main = (purity.groupBy("media_id", "segment_id")
            .agg(F.min(F.struct((-F.col("share")).alias("k"), "label")).alias("_m"))
            .select("media_id", "segment_id", F.col("_m.label").alias("main_label")))
    joined = scored.select("media_id", "segment_id", "pred").join(
        main, ["media_id", "segment_id"], "left")
    is_hl = F.col("pred").isin(*classes)
    labelled = F.col("main_label").isNotNull()
    return joined.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count("main_label").alias("n_labelled"),
        F.sum(is_hl.cast("long")).alias("n_predicted"),
        F.sum((is_hl & labelled).cast("long")).alias("n_agree"),
        F.sum(F.col("pred").eqNullSafe(F.col("main_label")).cast("long")).alias("n_same_class"))
