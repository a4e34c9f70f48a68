"""Data-quality and catalogue audits over the media tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.keys import base_name, drop_suffix, video_stem
from reelscope.functions.vectors import is_valid_vector, norm, unique_frames, valid_frames
from reelscope.operators.timeline import prev_in_order, running_count

VIDEO_SUFFIXES = ("webm", "mp4", "mkv")
UPLOAD_PATTERN = r"^uploads/([^/]+)/([^/]+)$"


def scan_media(media_files: DataFrame, suffixes=VIDEO_SUFFIXES) -> DataFrame:
    """Video files exactly one folder below 'uploads/', keyed by file stem.

    Other suffixes, unfinished '.part' files, hidden names and deeper
    folders are skipped; the suffix test ignores case.
    """
    folder = F.regexp_extract("path", UPLOAD_PATTERN, 1)
    name = F.regexp_extract("path", UPLOAD_PATTERN, 2)
    ext = F.lower(F.substring_index(name, ".", -1))
    keep = (F.col("path").rlike(UPLOAD_PATTERN) & name.contains(".")
            & ~name.startswith(".") & ~folder.startswith(".")
            & ext.isin(*suffixes))
    return (media_files.filter(keep)
            .select("path", folder.alias("folder"), drop_suffix(name).alias("stem"),
                    ext.alias("ext"), "size_bytes"))


def catalog_file_check(videos: DataFrame, scanned: DataFrame) -> DataFrame:
    """Catalogue videos without an uploaded file, and files without a video."""
    names = scanned.select(base_name(F.col("path")).alias("file_name")).distinct()
    no_file = (videos.join(names, "file_name", "left_anti")
               .select(F.lit("no_file").alias("side"), F.col("media_id").alias("item")))
    no_video = (scanned.join(videos.select(F.col("media_id").alias("stem")), "stem", "left_anti")
                .select(F.lit("no_video").alias("side"), F.col("path").alias("item")))
    return no_file.unionByName(no_video)


def media_inventory(videos: DataFrame, frames: DataFrame, frame_text: DataFrame,
                    audio: DataFrame, ok: DataFrame) -> DataFrame:
    """Per catalogued video: frame, valid frame, text, audio chunk and label counts."""
    f = (unique_frames(frames).groupBy("media_id")
         .agg(F.count(F.lit(1)).alias("n_frames"),
              F.sum(is_valid_vector(F.col("embedding")).cast("long")).alias("n_valid_frames")))
    t = frame_text.groupBy("media_id").agg(F.count(F.lit(1)).alias("n_texts"))
    a = audio.groupBy("media_id").agg(F.count_distinct("chunk_idx").alias("n_audio_chunks"))
    n = ok.groupBy("media_id").agg(F.count(F.lit(1)).alias("n_ok_annotations"))
    out = videos.select("media_id")
    for part in (f, t, a, n):
        out = out.join(part, "media_id", "left")
    counts = ["n_frames", "n_valid_frames", "n_texts", "n_audio_chunks", "n_ok_annotations"]
    out = out.select("media_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in counts])
    return out.withColumn("trainable", (F.col("n_valid_frames") > 0) & (F.col("n_audio_chunks") > 0)
                          & (F.col("n_texts") > 0))


def orphan_records(videos: DataFrame, frames: DataFrame, frame_text: DataFrame,
                   audio: DataFrame, annotations: DataFrame) -> DataFrame:
    """Rows per table and media key that no catalogued video matches."""
    known = videos.select(F.col("media_id").alias("media_key"))
    keyed = (frames.select(F.lit("frame_vectors").alias("source_table"),
                           F.col("media_id").alias("media_key"))
             .unionByName(frame_text.select(F.lit("frame_text").alias("source_table"),
                                            F.col("media_id").alias("media_key")))
             .unionByName(audio.select(F.lit("audio_chunks").alias("source_table"),
                                       F.col("media_id").alias("media_key")))
             .unionByName(annotations.select(F.lit("annotations").alias("source_table"),
                                             video_stem(F.col("video_name")).alias("media_key"))))
    # Count first (a partial aggregate), then test the few distinct keys.
    counted = keyed.groupBy("source_table", "media_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(known, "media_key", "left_anti").select("source_table", "media_key", "n_rows")


def late_frames(frames: DataFrame, videos: DataFrame, hours: float = 1.0) -> DataFrame:
    """Per video, rows that arrived more than ``hours`` after capture."""
    lag_us = (F.unix_micros("ingested_at") - F.unix_micros("recorded_at") - F.col("pts_ms") * 1000)
    rows = (frames.select("media_id", "pts_ms", "ingested_at")
            .join(videos.select("media_id", "recorded_at"), "media_id")
            .withColumn("_lag", lag_us)
            .filter(F.col("_lag") > int(hours * 3600 * 1_000_000)))
    return rows.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.floor(F.max("_lag") / 1_000_000).cast("bigint").alias("max_lag_s"))


def upload_sessions(videos: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each uploader's uploads split by gaps over ``gap_minutes``.

    The previous upload and the running session number come from per-day
    buckets plus a small per-bucket summary, so a very active uploader is
    not processed in one task.
    """
    day = F.floor(F.unix_seconds("uploaded_at") / 86400)
    v = videos.select("uploader", "media_id", "uploaded_at", "duration_ms").withColumn("_d", day)
    with_prev = prev_in_order(v, key="uploader", order=["uploaded_at", "media_id"], carry=[],
                              bucket_col="_d")
    gap_us = F.unix_micros("uploaded_at") - F.unix_micros("uploaded_at_prev")
    flagged = with_prev.withColumn("_new", F.col("uploaded_at_prev").isNull()
                                   | (gap_us > gap_minutes * 60 * 1_000_000))
    numbered = running_count(flagged, key="uploader", order=["uploaded_at", "media_id"],
                             flag="_new", bucket_col="_d", name="session_no")
    return numbered.groupBy("uploader", "session_no").agg(
        F.min("uploaded_at").alias("session_start"), F.max("uploaded_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_videos"),
        # Sum of the known lengths; a session of unknown lengths sums to 0.
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_ms"))


def frame_norm_quantiles(frames: DataFrame, videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per game: valid frame count (exact) and approximate p50 / p90 of norms.

    ``percentile_approx`` keeps a bounded sketch per group, so a game with a
    large share of the frames costs no more memory than a small one.
    """
    vf = valid_frames(frames).join(videos.select("media_id", "game"), "media_id")
    normed = vf.select("game", norm(F.col("embedding").cast("array<double>")).alias("_n"))
    return (normed.groupBy("game")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_n", [0.5, 0.9], accuracy).alias("_q"))
            .select("game", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def timeline_validation(videos: DataFrame, frames: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per video: frame and audio extents against declared length and rate."""
    last = frames.groupBy("media_id").agg(F.max("pts_ms").alias("last_pts_ms"))
    aud = decoded.select("media_id", F.col("duration_ms").alias("audio_ms"))
    v = videos.select("media_id", "duration_ms", "fps").join(last, "media_id", "left") \
        .join(aud, "media_id", "left")

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    out = v.select(
        "media_id", "last_pts_ms", "audio_ms",
        F.col("duration_ms").isNull().alias("no_duration"),
        (F.col("fps").isNull() | flag(F.col("fps") <= 0)).alias("bad_fps"),
        flag(F.col("last_pts_ms") >= F.col("duration_ms")).alias("frames_past_end"),
        flag(F.col("audio_ms") > F.col("duration_ms") + 1000).alias("audio_past_end"),
        F.col("last_pts_ms").isNull().alias("missing_frames"))
    flags = ["no_duration", "bad_fps", "frames_past_end", "audio_past_end", "missing_frames"]
    ok = ~F.greatest(*[F.col(c) for c in flags])
    return out.withColumn("ok", ok)


def write_validation(result: DataFrame, quarantine_path: str) -> None:
    """Write videos that fail any check to a quarantine table."""
    result.filter(~F.col("ok")).write.mode("overwrite").parquet(quarantine_path)
