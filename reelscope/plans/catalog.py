"""Jobs over annotations, the catalogue and the upload listing.

Each job takes a SparkSession and the folder holding the input tables and
returns its result as a DataFrame; optional output paths make it also
write the tables the job is responsible for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import annotations as ann
from reelscope.operators import audio as aud
from reelscope.operators import history as hi
from reelscope.operators import quality as q
from reelscope.operators import timeline as tl
from reelscope.sources.tables import Tables


def ok_annotations(t: Tables) -> DataFrame:
    return ann.valid_annotations(t.annotations, t.videos)


def ingest_annotations(spark: SparkSession, tables_dir: str, clean_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Validated annotations; optionally writes the clean and quarantine tables."""
    t = Tables(spark, tables_dir)
    parsed = ann.ingest_annotations(t.annotations, t.videos)
    if clean_path and quarantine_path:
        ann.write_ingested(parsed, clean_path, quarantine_path)
    return ann.ingest_result(parsed)


def segment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.segment_keys(ok_annotations(Tables(spark, tables_dir)))


def cut_list(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    cuts = ann.cut_list(ok_annotations(t), t.videos)
    if out_path:
        ann.write_cut_list(cuts, out_path)
    return cuts


def pending_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ann.pending_cuts(ok_annotations(t), t.media_files)


def upsert_segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.upsert_segment_labels(ok_annotations(Tables(spark, tables_dir)))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each segment's label, with the time it was valid."""
    return hi.label_history(ok_annotations(Tables(spark, tables_dir)))


def training_set_diff(spark: SparkSession, tables_dir: str, old: str = "2026-03-16 00:00:00",
                      new: str = "2026-06-01 00:00:00") -> DataFrame:
    """What changed in the labelled segments and their frames between two times (UTC)."""
    t = Tables(spark, tables_dir)
    times = [F.to_timestamp(F.lit(f"{time}+00:00")) for time in (old, new)]
    return hi.training_set_diff(*hi.training_sets(ok_annotations(t), t.frame_vectors, times))


def duplicate_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.duplicate_annotations(Tables(spark, tables_dir).annotations)


def annotator_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ann.annotator_quality(ann.ingest_annotations(t.annotations, t.videos))


def label_mix_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ann.label_mix_by_game(ok_annotations(t), t.videos)


def annotation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ann.annotation_coverage(ok_annotations(t), t.videos)


def segment_label_purity(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Share of each fixed segment covered by each label (the rest is background)."""
    t = Tables(spark, tables_dir)
    return tl.segment_label_purity(ok_annotations(t), t.videos, t.frame_vectors, seconds)


def annotation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.annotation_conflicts(ok_annotations(Tables(spark, tables_dir)))


def scan_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.scan_media(Tables(spark, tables_dir).media_files)


def catalog_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.catalog_file_check(t.videos, q.scan_media(t.media_files))


def media_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.media_inventory(t.videos, t.frame_vectors, t.frame_text, t.audio_chunks,
                             ok_annotations(t))


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.orphan_records(t.videos, t.frame_vectors, t.frame_text, t.audio_chunks, t.annotations)


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.late_frames(t.frame_vectors, t.videos)


def upload_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.upload_sessions(Tables(spark, tables_dir).videos)


def frame_norm_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.frame_norm_quantiles(t.frame_vectors, t.videos)


def timeline_validation(spark: SparkSession, tables_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    result = q.timeline_validation(t.videos, t.frame_vectors, aud.decode_audio(t.audio_chunks))
    if quarantine_path:
        q.write_validation(result, quarantine_path)
    return result
