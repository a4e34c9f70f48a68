"""Timeline operators over any table keyed by (media_id, time in ms).

Spark has no native range join, so :func:`range_join` turns "point inside
range" into an equi-join on (media_id, time bucket): ranges are listed under
each bucket they touch, points under the one bucket they fall in.  Ordered
neighbour look-ups (:func:`next_in_order`) work per time bucket too, so no
operator needs a window over a whole video, which may hold a large share of
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.keys import dashed, seg_name
from reelscope.functions.timecode import format_clock
from reelscope.functions.vectors import is_valid_vector, unique_frames

DEFAULT_BUCKET_MS = 10_000


def range_join(ranges: DataFrame, points: DataFrame, *, key: str = "media_id",
               start: str = "start_ms", end: str = "end_ms", t: str = "pts_ms",
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Inner join of ranges ``[start, end)`` and points with ``start <= t < end``.

    Each point lands in exactly one bucket, so every matching pair appears
    once.  A range is listed only up to the last point time of its key, so a
    range whose end lies far past the data costs nothing extra.  Column
    names other than ``key`` must differ between the two sides.
    """
    last = points.groupBy(key).agg(F.max(t).alias("_last_t"))
    r = (ranges.join(last, key)
         .filter((F.col(start) <= F.col("_last_t")) & (F.col(start) < F.col(end)))
         .withColumn("_bucket", F.explode(F.sequence(
             F.floor(F.col(start) / bucket_ms).cast("bigint"),
             F.floor(F.least(F.col(end) - 1, F.col("_last_t")) / bucket_ms).cast("bigint"))))
         .drop("_last_t"))
    p = points.withColumn("_bucket", F.floor(F.col(t) / bucket_ms).cast("bigint"))
    return (r.join(p, [key, "_bucket"])
            .filter((F.col(start) <= F.col(t)) & (F.col(t) < F.col(end)))
            .drop("_bucket"))


def next_in_order(rows: DataFrame, *, key: str, order: list[str], carry: list[str],
                  bucket_col: str, suffix: str = "_next") -> DataFrame:
    """Attach the next row (by ``order`` within ``key``) to every row.

    ``bucket_col`` must be non-decreasing along ``order`` (for example the
    time divided by a bucket length).  Within a bucket the successor comes
    from a window over (key, bucket); the last row of a bucket takes the first
    row of the next non-empty bucket, found on a per-bucket summary table.
    The last row of a key gets NULLs.
    """
    cols = order + carry
    in_bucket = Window.partitionBy(key, bucket_col).orderBy(*order)
    rows = rows.withColumn("_nxt", F.lead(F.struct(*cols)).over(in_bucket))
    firsts = (rows.groupBy(key, bucket_col)
              .agg(F.min(F.struct(*cols)).alias("_first")))
    by_bucket = Window.partitionBy(key).orderBy(bucket_col)
    chain = (firsts.withColumn("_following", F.lead("_first").over(by_bucket))
             .select(key, bucket_col, "_following"))
    joined = rows.join(chain, [key, bucket_col], "left")
    nxt = F.coalesce(F.col("_nxt"), F.col("_following"))
    out = joined
    for c in cols:
        out = out.withColumn(c + suffix, nxt[c])
    return out.drop("_nxt", "_following")


def cut_segments(ok: DataFrame, frames: DataFrame) -> DataFrame:
    """Frames of each valid annotated range, time restarting at zero.

    Ranges equal in video, bounds and label form one segment, cut once;
    overlapping segments each get the frame.  Embedding validity is ignored.
    """
    segments = ok.select("media_id", "start_ms", "end_ms", "label").distinct()
    # Few frames lie in a range: copies are dropped among those only.
    joined = range_join(segments, frames.select("media_id", "frame_idx", "pts_ms")) \
        .dropDuplicates(["media_id", "start_ms", "end_ms", "label", "frame_idx"])
    return joined.select(
        F.concat(F.col("media_id"), F.lit("_"), dashed(format_clock(F.col("start_ms"))))
        .alias("segment_id"),
        "media_id", "start_ms", "end_ms", "label", "frame_idx", "pts_ms",
        (F.col("pts_ms") - F.col("start_ms")).alias("rel_ms"))


def write_segments_by_label(segment_frames: DataFrame, path: str) -> None:
    """One folder per label, so readers of one class prune the others."""
    segment_frames.write.mode("overwrite").partitionBy("label").parquet(path)


def video_lengths(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Length D per catalogued video: duration_ms, else last pts_ms + 1."""
    last = frames.groupBy("media_id").agg((F.max("pts_ms") + 1).alias("_end"))
    return (videos.select("media_id", "duration_ms").join(last, "media_id", "left")
            .select("media_id", F.coalesce("duration_ms", "_end").alias("length_ms"))
            .filter(F.col("length_ms").isNotNull()))


def fixed_segments(videos: DataFrame, frames: DataFrame, seconds: int = 10) -> DataFrame:
    """Back-to-back segments of ``seconds``, the short last one kept.

    ``n_frames`` counts valid frames (copies once) by integer division of
    their time, an equi-join rather than a range join.
    """
    if not 5 <= seconds <= 30:
        raise ValueError("segment length must be between 5 and 30 seconds")
    span = seconds * 1000
    lengths = video_lengths(videos, frames).filter(F.col("length_ms") > 0)
    segs = (lengths
            .withColumn("seg_idx", F.explode(F.sequence(
                F.lit(0).cast("bigint"), ((F.col("length_ms") - 1) / span).cast("bigint"))))
            .select("media_id", "seg_idx",
                    (F.col("seg_idx") * span).alias("start_ms"),
                    F.least((F.col("seg_idx") + 1) * span, F.col("length_ms")).alias("end_ms"),
                    "length_ms"))
    # Frames are counted by integer division of their time (an equi-join,
    # not a range join); frames at or past D belong to no segment.
    counted = (unique_frames(frames.filter(is_valid_vector(F.col("embedding")))
                             .select("media_id", "frame_idx", "pts_ms"))
               .join(lengths.select("media_id", "length_ms"), "media_id")
               .filter((F.col("pts_ms") >= 0) & (F.col("pts_ms") < F.col("length_ms")))
               .withColumn("seg_idx", F.floor(F.col("pts_ms") / span).cast("bigint"))
               .groupBy("media_id", "seg_idx").agg(F.count(F.lit(1)).alias("n_frames")))
    return (segs.join(counted, ["media_id", "seg_idx"], "left")
            .select("media_id", seg_name(F.col("seg_idx")).alias("segment_id"), "seg_idx",
                    "start_ms", "end_ms",
                    F.coalesce(F.col("n_frames"), F.lit(0)).cast("bigint").alias("n_frames")))


def segment_label_purity(ok: DataFrame, videos: DataFrame, frames: DataFrame,
                         seconds: int = 10) -> DataFrame:
    """Per fixed segment and label, how much of the segment the label covers.

    Segments are those of :func:`fixed_segments`.  Each distinct valid range
    is clipped to its video's length and listed under every segment it
    touches (an equi-join on the segment index, not a range join); within a
    (segment, label) group the pieces are merged as a union, so overlapping
    and repeated ranges count once.  ``share`` is the covered part of the
    segment's length.  Only labels that cover part of a segment give a row;
    what no label covers is background, the training signal for a class of
    its own.
    """
    span = seconds * 1000
    lengths = video_lengths(videos, frames).filter(F.col("length_ms") > 0)
    segs = fixed_segments(videos, frames, seconds).select(
        "media_id", "segment_id", "seg_idx", "start_ms", "end_ms")
    ranges = (ok.select("media_id", "label", F.col("start_ms").alias("s"),
                        F.col("end_ms").alias("e")).distinct()
              .join(lengths, "media_id")
              .withColumn("e", F.least(F.col("e"), F.col("length_ms")))
              .filter(F.col("e") > F.greatest(F.col("s"), F.lit(0))))
    touched = ranges.withColumn("seg_idx", F.explode(F.sequence(
        F.floor(F.greatest(F.col("s"), F.lit(0)) / span).cast("bigint"),
        F.floor((F.col("e") - 1) / span).cast("bigint"))))
    pieces = (touched.join(segs, ["media_id", "seg_idx"])
              .select("media_id", "segment_id", "seg_idx", "start_ms", "end_ms", "label",
                      F.greatest(F.col("s"), F.col("start_ms")).alias("ps"),
                      F.least(F.col("e"), F.col("end_ms")).alias("pe"))
              .filter(F.col("pe") > F.col("ps")))
    group = ["media_id", "seg_idx", "label"]
    # Gaps and islands inside one (segment, label) group: a group holds only
    # the ranges of one label that touch one segment.
    ordered = Window.partitionBy(*group).orderBy("ps", "pe")
    reach = F.max("pe").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn("_new", (reach.isNull() | (F.col("ps") > reach)).cast("int"))
    islands = flagged.withColumn("_island", F.sum("_new").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = (islands.groupBy(*group, "_island")
              .agg(F.first("segment_id").alias("segment_id"), F.first("start_ms").alias("start_ms"),
                   F.first("end_ms").alias("end_ms"),
                   (F.max("pe") - F.min("ps")).alias("_len")))
    return (merged.groupBy("media_id", "segment_id", "seg_idx", "start_ms", "end_ms", "label")
            .agg(F.sum("_len").cast("bigint").alias("covered_ms"))
            .withColumn("share", F.col("covered_ms") / (F.col("end_ms") - F.col("start_ms"))))


def resample_frames_by_time(frames: DataFrame, fps: float = 1.0,
                            bucket_slots: int = 600) -> DataFrame:
    """Constant-rate frame series: one row per slot between first and last.

    An occupied slot keeps its latest frame (largest pts_ms, then frame_idx);
    an empty slot repeats the frame of the nearest occupied slot before it.
    """
    f = unique_frames(frames.select("media_id", "frame_idx", "pts_ms"))
    slot = F.floor(F.col("pts_ms") * F.lit(fps) / 1000.0 + 0.5).cast("bigint")
    occupied = (f.withColumn("slot", slot).groupBy("media_id", "slot")
                .agg(F.max(F.struct("pts_ms", "frame_idx")).alias("k"))
                .select("media_id", "slot", F.col("k.frame_idx").alias("frame_idx"))
                .withColumn("_b", F.floor(F.col("slot") / bucket_slots)))
    linked = next_in_order(occupied, key="media_id", order=["slot"], carry=[],
                           bucket_col="_b")
    filled = linked.withColumn("s", F.explode(F.sequence(
        F.col("slot"), F.coalesce(F.col("slot_next") - 1, F.col("slot")))))
    return filled.select(
        "media_id", F.col("s").alias("slot"),
        F.floor(F.col("s") * 1000.0 / F.lit(fps)).cast("bigint").alias("t_ms"),
        "frame_idx", (F.col("s") != F.col("slot")).alias("repeated"))


def sample_frames_by_stride(frames: DataFrame, videos: DataFrame, rate: float = 1.0) -> DataFrame:
    """Every n-th frame with n = max(floor(fps / rate), 1); renumbered from 0.

    A missing or zero frame rate counts as ``rate`` (stride 1); frames of
    uncatalogued videos are skipped.
    """
    fps = F.when(F.col("fps").isNull() | (F.col("fps") == 0), F.lit(rate)).otherwise(F.col("fps"))
    strides = videos.select("media_id", F.greatest(
        F.floor(fps / F.lit(rate)), F.lit(1)).cast("bigint").alias("stride"))
    f = unique_frames(frames.select("media_id", "frame_idx", "pts_ms"))
    return (f.join(strides, "media_id")
            .filter(F.col("frame_idx") % F.col("stride") == 0)
            .select("media_id", "frame_idx",
                    F.floor(F.col("frame_idx") / F.col("stride")).cast("bigint").alias("new_idx"),
                    "pts_ms", "stride"))


def frame_gap_report(frames: DataFrame, gap_ms: int = 2000,
                     bucket_ms: int = 60_000) -> DataFrame:
    """Consecutive frames (by pts_ms, then frame_idx) more than gap_ms apart."""
    f = (unique_frames(frames.select("media_id", "frame_idx", "pts_ms"))
         .withColumn("_b", F.floor(F.col("pts_ms") / bucket_ms)))
    linked = next_in_order(f, key="media_id", order=["pts_ms", "frame_idx"], carry=[],
                           bucket_col="_b")
    return (linked.filter(F.col("pts_ms_next") - F.col("pts_ms") > gap_ms)
            .select("media_id", F.col("frame_idx").alias("from_idx"),
                    F.col("frame_idx_next").alias("to_idx"),
                    F.col("pts_ms").alias("from_ms"), F.col("pts_ms_next").alias("to_ms"),
                    (F.col("pts_ms_next") - F.col("pts_ms")).alias("gap_ms")))


def highlight_reel(highlights: DataFrame) -> DataFrame:
    """Edit list: per video, selected segments in time order, end to end.

    A video's highlights are bounded by its length over the segment length,
    so the per-video window is small.
    """
    w = Window.partitionBy("media_id").orderBy("start_ms", "segment_id")
    dur = F.col("end_ms") - F.col("start_ms")
    return (highlights
            .withColumn("duration_ms", dur)
            .select("media_id",
                    F.row_number().over(w).cast("bigint").alias("position"),
                    "segment_id", "start_ms", "end_ms", "duration_ms",
                    F.coalesce(F.sum("duration_ms").over(
                        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                    .cast("bigint").alias("reel_start_ms"),
                    F.sum("duration_ms").over(Window.partitionBy("media_id"))
                    .cast("bigint").alias("reel_ms")))


def prev_in_order(rows: DataFrame, *, key: str, order: list[str], carry: list[str],
                  bucket_col: str, suffix: str = "_prev") -> DataFrame:
    """Attach the previous row (by ``order`` within ``key``) to every row.

    The mirror of :func:`next_in_order`: a window over (key, bucket) gives the
    predecessor inside a bucket; the first row of a bucket takes the last
    row of the previous non-empty bucket from a per-bucket summary.
    """
    cols = order + carry
    in_bucket = Window.partitionBy(key, bucket_col).orderBy(*order)
    rows = rows.withColumn("_prv", F.lag(F.struct(*cols)).over(in_bucket))
    lasts = rows.groupBy(key, bucket_col).agg(F.max(F.struct(*cols)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy(bucket_col)
    chain = (lasts.withColumn("_before", F.lag("_last").over(by_bucket))
             .select(key, bucket_col, "_before"))
    joined = rows.join(chain, [key, bucket_col], "left")
    prv = F.coalesce(F.col("_prv"), F.col("_before"))
    out = joined
    for c in cols:
        out = out.withColumn(c + suffix, prv[c])
    return out.drop("_prv", "_before")


def running_count(rows: DataFrame, *, key: str, order: list[str], flag: str,
                  bucket_col: str, name: str) -> DataFrame:
    """Running count of true ``flag`` values in order within ``key``.

    Per-bucket counts are turned into offsets on the small bucket summary;
    within a bucket a window over (key, bucket) adds the local count.
    """
    in_bucket = (Window.partitionBy(key, bucket_col).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_loc", F.sum(F.col(flag).cast("long")).over(in_bucket))
    per = rows.groupBy(key, bucket_col).agg(F.sum(F.col(flag).cast("long")).alias("_cnt"))
    offs = per.select(key, bucket_col, F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(key).orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(offs, [key, bucket_col])
            .withColumn(name, (F.col("_off") + F.col("_loc")).cast("bigint"))
            .drop("_loc", "_off"))
