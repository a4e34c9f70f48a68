"""Labelled time ranges: validation, keys, cut lists, curation and audits.

Every operator here starts from :func:`ingest_annotations`, which parses
the submitted clock strings once and gives each row a status.  Only rows
with status ``'ok'`` feed segments, features and training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.keys import (dashed, range_key, segment_key, strip_ws,
                                      video_stem)
from reelscope.functions.timecode import parse_clock_ms
from reelscope.operators.timeline import next_in_order, running_count

STATUS_OK = "ok"


def ingest_annotations(annotations: DataFrame, videos: DataFrame) -> DataFrame:
    """Parse and validate raw annotations; one row per input row.

    Adds ``media_id`` (stem of the file name, NULL if the catalogue does not
    know it), ``start_ms``/``end_ms`` and ``status``: the first that applies of
    ``bad_time``, ``inverted``, ``unknown_video``, ``no_label``, else ``ok``.
    All input columns are kept so later operators can reuse the raw strings.
    """
    known = videos.select(F.col("media_id").alias("_known")).distinct()
    parsed = (annotations
              .withColumn("_stem", video_stem(F.col("video_name")))
              .withColumn("start_ms", parse_clock_ms(F.col("start_time")))
              .withColumn("end_ms", parse_clock_ms(F.col("end_time"))))
    joined = parsed.join(known, parsed["_stem"] == known["_known"], "left")
    status = (F.when(F.col("start_ms").isNull() | F.col("end_ms").isNull(), "bad_time")
              .when(F.col("start_ms") >= F.col("end_ms"), "inverted")
              .when(F.col("_known").isNull(), "unknown_video")
              .when(F.col("label").isNull(), "no_label")
              .otherwise(STATUS_OK))
    return (joined
            .withColumn("media_id", F.col("_known"))
            .withColumn("status", status)
            .drop("_stem", "_known"))


def ingest_result(parsed: DataFrame) -> DataFrame:
    """The published columns of :func:`ingest_annotations`."""
    return parsed.select("ann_id", "media_id", "start_ms", "end_ms", "label", "status")


def valid_annotations(annotations: DataFrame, videos: DataFrame) -> DataFrame:
    """Rows with status 'ok' (duplicates kept), all columns."""
    return ingest_annotations(annotations, videos).filter(F.col("status") == STATUS_OK)


def write_ingested(parsed: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with their status) as Parquet."""
    out = ingest_result(parsed)
    out.filter(F.col("status") == STATUS_OK).drop("status") \
        .write.mode("overwrite").parquet(clean_path)
    out.filter(F.col("status") != STATUS_OK).write.mode("overwrite").parquet(quarantine_path)


def segment_keys(ok: DataFrame) -> DataFrame:
    """Key each valid annotation by video and start, and by its full range.

    ``key_conflict`` marks rows whose start-key is shared with another row of
    a different end or label; exact repeats alone do not conflict.
    """
    keyed = (ok
             .withColumn("segment_id", segment_key(video_stem(F.col("video_name")),
                                                   F.col("start_time")))
             .withColumn("range_key", F.concat(F.col("segment_id"), F.lit("-"),
                                               dashed(F.col("end_time")))))
    # Distinct (end, label) variants per key: a small aggregate joined back,
    # instead of a window that would hold a whole key group in one task.
    variants = (keyed.groupBy("segment_id")
                .agg(F.count_distinct(F.col("end_time"),
                                      F.coalesce(F.col("label"), F.lit("\u0000"))).alias("_v")))
    return (keyed.join(variants, "segment_id")
            .select("ann_id", "segment_id", "range_key",
                    (F.col("_v") > 1).alias("key_conflict")))


def cut_list(ok: DataFrame, videos: DataFrame) -> DataFrame:
    """One cut per distinct (video, start text, end text); labels ignored."""
    cuts = ok.select("media_id", "start_time", "end_time").distinct()
    return (cuts.join(videos.select("media_id", "file_name"), "media_id")
            .select(range_key(F.col("media_id"), F.col("start_time"), F.col("end_time"))
                    .alias("range_key"), "file_name", "start_time", "end_time"))


def write_cut_list(cuts: DataFrame, path: str) -> None:
    """Headerless tab-separated file, path/start/end per line."""
    (cuts.select("file_name", "start_time", "end_time")
     .write.mode("overwrite").option("sep", "\t").option("header", False).csv(path))


def segment_output_path(label, media_id, start_time):
    return F.concat(F.lit("segments/"), label, F.lit("/"), media_id, F.lit("_"),
                    dashed(start_time), F.lit(".webm"))


def pending_cuts(ok: DataFrame, media_files: DataFrame) -> DataFrame:
    """Cuts whose output file is not in the listing yet, one per output path.

    Re-running after the listed outputs exist yields nothing, so a stopped
    cutting run resumes where it stopped.  The representative per path is the
    smallest ann_id (a min over a struct, so no window over the path group).
    """
    with_path = ok.withColumn("path", segment_output_path(
        F.col("label"), F.col("media_id"), F.col("start_time")))
    first = (with_path.groupBy("path")
             .agg(F.min(F.struct("ann_id", "media_id", "start_ms", "end_ms", "label")).alias("r"))
             .select("path", "r.*"))
    done = media_files.select("path")
    return first.join(done, "path", "left_anti")


def upsert_segment_labels(ok: DataFrame) -> DataFrame:
    """Curated labels: per (media_id, start_ms) the latest submission wins.

    Ties on submitted_at go to the larger ann_id.  The result depends only on
    the set of submissions, so re-applying batches in any order is idempotent.
    """
    return (ok.groupBy("media_id", "start_ms")
            .agg(F.max(F.struct("submitted_at", "ann_id", "end_ms", "label")).alias("w"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct(F.col("end_ms"),
                                  F.coalesce(F.col("label"), F.lit("\u0000"))).alias("_v"))
            .select("media_id", "start_ms", F.col("w.end_ms").alias("end_ms"),
                    F.col("w.label").alias("label"), F.col("w.ann_id").alias("ann_id"),
                    "versions", (F.col("_v") > 1).alias("conflict")))


def merge_segment_labels(curated: DataFrame, submissions: DataFrame) -> DataFrame:
    """Merge new 'ok' submissions into an existing curated table by key.

    The curated table keeps, per key, the winner and the version history
    counters; merging recomputes the key groups touched by the submissions
    from (winner, counts) and the new rows, leaving other keys untouched.
    ``curated`` must carry the columns of :func:`upsert_segment_labels` plus
    ``submitted_at``, ``variants`` (distinct end/label pairs) and ``ann_ids`` (the
    submissions counted so far, so that merging the same ones again changes nothing).
    """
    new = (submissions.groupBy("media_id", "start_ms")
           .agg(F.max(F.struct("submitted_at", "ann_id", "end_ms", "label")).alias("w"),
                F.collect_set("ann_id").alias("ann_ids"),
                F.collect_set(F.struct("end_ms", "label")).alias("variants")))
    old = curated.select("media_id", "start_ms",
                         F.struct("submitted_at", "ann_id", "end_ms", "label").alias("w"),
                         "ann_ids", "variants")
    both = old.unionByName(new)
    return (both.groupBy("media_id", "start_ms")
            .agg(F.max("w").alias("w"), F.array_distinct(F.flatten(F.collect_list("ann_ids"))).alias("ann_ids"),
                 F.array_distinct(F.flatten(F.collect_list("variants"))).alias("variants"))
            .select("media_id", "start_ms", F.col("w.end_ms").alias("end_ms"),
                    F.col("w.label").alias("label"), F.col("w.ann_id").alias("ann_id"),
                    F.size("ann_ids").cast("bigint").alias("versions"),
                    (F.size("variants") > 1).alias("conflict"),
                    F.col("w.submitted_at").alias("submitted_at"), "variants", "ann_ids"))


def curated_from_submissions(ok: DataFrame) -> DataFrame:
    """An empty-history curated table built from a first batch of submissions."""
    empty = ok.sparkSession.createDataFrame([], (
        "media_id string, start_ms bigint, end_ms bigint, label string, ann_id bigint, "
        "versions bigint, conflict boolean, submitted_at timestamp, "
        "variants array<struct<end_ms:bigint,label:string>>, ann_ids array<bigint>"))
    return merge_segment_labels(empty, ok)


def duplicate_annotations(annotations: DataFrame) -> DataFrame:
    """Groups of rows equal in video, times and label (NULL equals NULL)."""
    keys = ["video_name", "start_time", "end_time", "label"]
    return (annotations.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("ann_id")).alias("ann_ids"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted"))
            .filter(F.col("n") >= 2))


def annotator_quality(parsed: DataFrame) -> DataFrame:
    """Per annotator and status: row count and share of the annotator's rows."""
    per_status = parsed.groupBy("annotator", "status").agg(F.count(F.lit(1)).alias("n"))
    totals = parsed.groupBy("annotator").agg(F.count(F.lit(1)).alias("_total"))
    return (per_status.join(totals, per_status["annotator"].eqNullSafe(totals["annotator"]))
            .select(per_status["annotator"], "status", "n",
                    (F.col("n") / F.col("_total")).alias("share")))


def label_mix_by_game(ok: DataFrame, videos: DataFrame) -> DataFrame:
    """Valid annotations and labelled seconds per game and label."""
    rows = ok.join(videos.select("media_id", "game"), "media_id")
    per = rows.groupBy("game", "label").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("seconds"))
    game_tot = rows.groupBy("game").agg(F.count(F.lit(1)).alias("_g"))
    return (per.join(game_tot, per["game"].eqNullSafe(game_tot["game"]))
            .select(per["game"], "label", "n", "seconds", (F.col("n") / F.col("_g")).alias("share")))


def annotation_coverage(ok: DataFrame, videos: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Share of each video's length covered by the union of its valid ranges.

    Interval union by a sweep: each clipped range becomes a +1 and a -1 event,
    and the running sum of events in time order gives the coverage depth.
    The running sum and each event's successor are computed per time bucket
    with a small per-bucket summary (see :func:`running_count` and
    :func:`next_in_order`), so a video with very many ranges is still spread
    over many tasks.
    """
    vids = videos.filter(F.col("duration_ms").isNotNull()).select("media_id", "duration_ms")
    clipped = (ok.join(vids, "media_id")
               .select("media_id",
                       F.greatest(F.col("start_ms"), F.lit(0)).alias("s"),
                       F.least(F.col("end_ms"), F.col("duration_ms")).alias("e")))
    n_ranges = ok.groupBy("media_id").agg(F.count(F.lit(1)).alias("n_ranges"))
    live = clipped.filter(F.col("s") < F.col("e"))
    events = (live.select("media_id", F.col("s").alias("t"), F.lit(1).alias("d"))
              .unionByName(live.select("media_id", F.col("e").alias("t"), F.lit(-1).alias("d")))
              .groupBy("media_id", "t").agg(F.sum("d").alias("d"))
              .withColumn("_b", F.floor(F.col("t") / bucket_ms)))
    depth = running_count(events, key="media_id", order=["t"], flag="d", bucket_col="_b",
                          name="depth")
    sweep = next_in_order(depth, key="media_id", order=["t"], carry=[], bucket_col="_b")
    covered = (sweep.filter(F.col("depth") > 0)
               .groupBy("media_id").agg(F.sum(F.col("t_next") - F.col("t")).alias("covered_ms")))
    return (vids.join(n_ranges, "media_id", "left").join(covered, "media_id", "left")
            .select("media_id", "duration_ms",
                    F.coalesce("n_ranges", F.lit(0)).cast("bigint").alias("n_ranges"),
                    F.coalesce("covered_ms", F.lit(0)).cast("bigint").alias("covered_ms"))
            .withColumn("share", F.when(F.col("duration_ms") == 0, F.lit(0.0))
                        .otherwise(F.col("covered_ms") / F.col("duration_ms"))))


def annotation_conflicts(ok: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Pairs of overlapping valid ranges of one video with different labels.

    Overlap search is an equi-join on (media_id, time bucket): each range is
    listed under every bucket it touches, and a pair is kept only in the first
    bucket both share, so each overlapping pair is produced exactly once and
    no all-pairs product of a video is formed.
    """
    r = ok.select("ann_id", "media_id", "start_ms", "end_ms", "label")
    # A pair is found in the bucket of the later start, so no range needs
    # buckets past its video's last start: this bounds the explosion even for
    # ranges whose end lies absurdly far in the future.
    last_start = r.groupBy("media_id").agg(F.max("start_ms").alias("_last"))
    exploded = (r.join(last_start, "media_id")
                .withColumn("bucket", F.explode(F.sequence(
                    F.floor(F.col("start_ms") / bucket_ms),
                    F.floor(F.least(F.col("end_ms") - 1, F.col("_last")) / bucket_ms))))
                .drop("_last"))
    a = exploded.alias("a")
    b = exploded.alias("b")
    pairs = a.join(b, (F.col("a.media_id") == F.col("b.media_id"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.ann_id") < F.col("b.ann_id"))
                   & (F.col("a.start_ms") < F.col("b.end_ms"))
                   & (F.col("b.start_ms") < F.col("a.end_ms"))
                   & ~F.col("a.label").eqNullSafe(F.col("b.label")))
    first_shared = F.floor(F.greatest(F.col("a.start_ms"), F.col("b.start_ms")) / bucket_ms)
    return (pairs.filter(F.col("a.bucket") == first_shared)
            .select(F.col("a.ann_id").alias("ann_a"), F.col("b.ann_id").alias("ann_b"),
                    F.col("a.media_id").alias("media_id"),
                    F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"),
                    (F.least(F.col("a.end_ms"), F.col("b.end_ms"))
                     - F.greatest(F.col("a.start_ms"), F.col("b.start_ms"))).alias("overlap_ms")))


def label_index(ok: DataFrame) -> DataFrame:
    """Distinct labels numbered in code-point order from 0, with row counts.

    The label set is small (classes), so the global rank runs over the
    aggregated counts, never over annotation rows.
    """
    counts = ok.filter(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("label")  # binary (code-point) string order
    return counts.select("label", (F.row_number().over(w) - 1).cast("bigint").alias("label_idx"), "n")


def encode_labels(rows: DataFrame, index: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach label_idx; a label missing from the index raises an error."""
    idx = F.broadcast(index.select(F.col("label").alias("_l"), "label_idx"))
    joined = rows.join(idx, rows[label_col].eqNullSafe(idx["_l"]), "left").drop("_l")
    return joined.withColumn("label_idx", F.when(
        F.col("label_idx").isNull(),
        F.raise_error(F.concat(F.lit("unseen label: "), F.coalesce(F.col(label_col), F.lit("NULL")))))
        .otherwise(F.col("label_idx")).cast("bigint"))


def class_weights(ok: DataFrame) -> DataFrame:
    """Balanced weight N / (K * n_c) per class, attached to every valid row."""
    # The class table has one row per label, so the whole-table window and
    # the broadcast below both work on K rows, never on annotation rows.
    everything = Window.partitionBy()
    weights = label_index(ok).select(
        "label", "label_idx",
        (F.sum("n").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"))
    return (ok.join(F.broadcast(weights), "label")
            .select("ann_id", "label", "label_idx", "weight"))
