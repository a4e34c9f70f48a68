"""How labels and training data changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.vectors import is_valid_vector
from reelscope.operators.annotations import upsert_segment_labels
from reelscope.operators.timeline import range_join

SEGMENT = ["media_id", "start_ms"]


def label_history(ok: DataFrame) -> DataFrame:
    """Every version of each segment's end and label, with the time from which and until which it held.

    A version begins when a submission changes something; submissions that repeat the
    current state belong to it.  Of submissions at the same moment the largest ann_id counts.
    The versions valid at a time are the curated labels of all submissions up to then.
    """
    moments = ok.groupBy(*SEGMENT, "submitted_at").agg(F.max(F.struct("ann_id", "end_ms", "label")).alias("now"))
    order = Window.partitionBy(*SEGMENT).orderBy("submitted_at")
    state = F.struct("now.end_ms", "now.label")
    before = F.lag(state).over(order)
    changes = moments.withColumn("changed", before.isNull() | ~before.eqNullSafe(state)).where("changed")
    return changes.select(*SEGMENT, "now.end_ms", "now.label", F.col("submitted_at").alias("valid_from"),
                          F.lead("submitted_at").over(order).alias("valid_to"))


def training_sets(ok: DataFrame, frames: DataFrame, times: list[Column]) -> list[DataFrame]:
    """For each time, the curated labels of the submissions up to then, with the valid frames that had arrived.

    Labels without frames are left out.  Frames are read once for all times.
    """
    labels = [upsert_segment_labels(ok.where(F.col("submitted_at") <= time)).select(*SEGMENT, "end_ms", "label") for time in times]
    ranges = labels[0].select(*SEGMENT, "end_ms")
    for more in labels[1:]:
        ranges = ranges.union(more.select(*SEGMENT, "end_ms"))
    seen = frames.where(is_valid_vector(F.col("embedding"))).select("media_id", "frame_idx", "pts_ms", "ingested_at")
    # A frame counts from its earliest arrival.
    arrived = range_join(ranges.distinct(), seen).groupBy(*SEGMENT, "end_ms", "frame_idx").agg(F.min("ingested_at").alias("at"))
    counts = arrived.groupBy(*SEGMENT, "end_ms").agg(*[F.count_if(F.col("at") <= time).alias(f"n{i}") for i, time in enumerate(times)])
    return [one.join(counts, [*SEGMENT, "end_ms"]).where(F.col(f"n{i}") > 0).select(*SEGMENT, "end_ms", "label", F.col(f"n{i}").alias("frames"))
            for i, one in enumerate(labels)]


def training_set_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Segments whose entry differs between two training sets, and the first thing that does."""
    sides = [rows.select(*SEGMENT, F.struct("label", "end_ms", "frames").alias(name)) for rows, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], SEGMENT, "full")
    differs = lambda name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differs("label"), "label").when(differs("end_ms"), "end").when(differs("frames"), "frames"))
    return both.withColumn("change", change).where("change is not null").select(*SEGMENT, "change", *[
        F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("label", "end_ms", "frames") for side in ("old", "new")])
