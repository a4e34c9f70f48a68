"""Jobs that take over files: label sheets, cut lists, frame images, recordings, features and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.keys import drop_suffix
from reelscope.operators import annotations as ann
from reelscope.operators import cuts
from reelscope.session import materialize
from reelscope.sources import files
from reelscope.sources.tables import Tables


def _with_rejects(read: DataFrame, reject_path: str | None) -> DataFrame:
    """The rows read; files that could not be read go to ``reject_path``, if given."""
    if reject_path:
        read = materialize(read)  # both tables come from one reading
        files.rejected(read).write.mode("overwrite").parquet(reject_path)
    return files.accepted(read)


def import_annotation_files(spark: SparkSession, tables_dir: str, clean_path: str | None = None, quarantine_path: str | None = None,
                            reject_path: str | None = None, annotator: str | None = None) -> DataFrame:
    """Label sheets (CSV) as validated annotations, one row per record.

    Rows that pass go to ``clean_path`` in the form of the annotations table, others to
    ``quarantine_path`` with their status, and sheets that lack a column to ``reject_path``.
    An annotation's id follows from its sheet and record, so importing again changes nothing.
    """
    t = Tables(spark, tables_dir)
    sheets = t.label_files.where(F.col("path").startswith("sheets/"))
    rows = _with_rejects(files.read_label_sheets(sheets), reject_path)
    found = ann.ingest_annotations(rows, t.videos).select("path", "row_no", *files.SHEET_COLUMNS, "media_id", "start_ms", "end_ms", "status")
    if clean_path or quarantine_path:
        found = materialize(found)
    if clean_path:
        found.where(F.col("status") == ann.STATUS_OK).select(
            F.xxhash64("path", "row_no").alias("ann_id"), *files.SHEET_COLUMNS, F.lit(annotator).cast("string").alias("annotator"),
            F.current_timestamp().alias("submitted_at")).write.mode("overwrite").parquet(clean_path)
    if quarantine_path:
        found.where(F.col("status") != ann.STATUS_OK).write.mode("overwrite").parquet(quarantine_path)
    return found


def run_cut_lists(spark: SparkSession, tables_dir: str, out_path: str | None = None, reject_path: str | None = None) -> DataFrame:
    """Cuts of hand-written lists that are still to do, with the number of their frames.

    With ``out_path`` each cut's frames are written there; a run that was stopped goes on
    where it stopped.  Lines that name no known video or time go to ``reject_path``.
    """
    t = Tables(spark, tables_dir)
    lines = cuts.cut_lines(t.label_files.where(F.col("path").startswith("cuts/")), t.videos)
    if reject_path:
        lines.where("not valid").select("list_path", "line_no", "line").write.mode("overwrite").parquet(reject_path)
    pending = cuts.pending_list_cuts(lines, t.cut_files)
    if out_path:
        cuts.write_cuts(pending, t.frame_vectors, out_path)
    return cuts.count_cut_frames(pending, t.frame_vectors)


def read_frame_images(spark: SparkSession, tables_dir: str, reject_path: str | None = None) -> DataFrame:
    """RGB pixels of every frame image; unreadable files go to ``reject_path``."""
    read = files.read_images(Tables(spark, tables_dir).frame_images)
    return _with_rejects(read, reject_path).select("media_id", "frame_file", "height", "width", "rgb")


def frame_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frame images in the form that the image operators take, numbered like the video's frames.

    An image belongs to the frame whose file has the same name, whatever its suffix.
    """
    images = read_frame_images(spark, tables_dir).withColumn("stem", drop_suffix(F.col("frame_file")))
    numbers = Tables(spark, tables_dir).frame_vectors.select("media_id", drop_suffix(F.col("frame_file")).alias("stem"), "frame_idx")
    # Few frames have an image: pick theirs before copies are dropped.
    pictured = files.image_names(Tables(spark, tables_dir).frame_images).select("media_id").distinct()
    numbers = numbers.join(pictured, "media_id", "left_semi").distinct()
    return images.join(numbers, ["media_id", "stem"]).select(
        "media_id", "frame_idx", "width", "height", F.lit(3).alias("n_channels"), F.col("rgb").alias("data"))


def import_recordings(spark: SparkSession, tables_dir: str, out_path: str | None = None, reject_path: str | None = None) -> DataFrame:
    """WAV recordings as rows of the audio chunk table, written to ``out_path`` if given."""
    sound = Tables(spark, tables_dir).saved_files.where(F.col("path").endswith(".wav"))
    chunks = _with_rejects(files.read_recordings(sound), reject_path)
    form = ["media_id", "chunk_idx", "sample_rate", "channels", "first_sample", "pcm"]
    if out_path:
        chunks.select(*form).write.mode("overwrite").parquet(out_path)
    return chunks.select("path", *form)


def import_feature_files(spark: SparkSession, tables_dir: str, store_path: str | None = None, reject_path: str | None = None) -> DataFrame:
    """Image and audio feature matrices of earlier runs, one row per time step."""
    saved = Tables(spark, tables_dir).saved_files
    # Frame matrices have one row per frame, audio matrices one column per time step.
    read = files.read_feature_files(saved, "frame_feats", 0).withColumn("kind", F.lit("frame")).unionByName(
        files.read_feature_files(saved, "audio_feats", 1).withColumn("kind", F.lit("audio")))
    steps = _with_rejects(read, reject_path).select("media_id", "kind", "step", "vec")
    if store_path:
        steps.write.mode("overwrite").partitionBy("kind").parquet(store_path)
    return steps


def import_frame_texts(spark: SparkSession, tables_dir: str, out_path: str | None = None, reject_path: str | None = None) -> DataFrame:
    """Text recognized on frames, from one JSON file per video, written to ``out_path`` if given."""
    maps = Tables(spark, tables_dir).saved_files.where(F.lower("path").endswith(".json"))
    texts = _with_rejects(files.read_text_maps(maps), reject_path)
    if out_path:
        texts.select("media_id", "frame_file", "text").write.mode("overwrite").parquet(out_path)
    return texts.select("path", "media_id", "frame_file", "text")
