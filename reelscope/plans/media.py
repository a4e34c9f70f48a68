"""Jobs over frames, recognized text and audio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import audio as aud
from reelscope.operators import frames as fr
from reelscope.operators import text as tx
from reelscope.operators import timeline as tl
from reelscope.operators.annotations import upsert_segment_labels
from reelscope.plans.catalog import ok_annotations
from reelscope.sources.tables import Tables


def cut_segments(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    result = tl.cut_segments(ok_annotations(t), t.frame_vectors)
    if out_path:
        tl.write_segments_by_label(result, out_path)
    return result


def fixed_segments(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tl.fixed_segments(t.videos, t.frame_vectors, seconds)


def resample_frames_by_time(spark: SparkSession, tables_dir: str, fps: float = 1.0) -> DataFrame:
    return tl.resample_frames_by_time(Tables(spark, tables_dir).frame_vectors, fps)


def sample_frames_by_stride(spark: SparkSession, tables_dir: str, rate: float = 1.0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tl.sample_frames_by_stride(t.frame_vectors, t.videos, rate)


def frame_gap_report(spark: SparkSession, tables_dir: str, gap_ms: int = 2000) -> DataFrame:
    return tl.frame_gap_report(Tables(spark, tables_dir).frame_vectors, gap_ms)


def segment_image_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fr.segment_image_means(ok_annotations(t), t.frame_vectors)


def video_image_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.video_image_means(Tables(spark, tables_dir).frame_vectors)


def stack_frame_sequence(spark: SparkSession, tables_dir: str,
                         store_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if store_path:
        fr.write_sequence_store(t.frame_vectors, store_path)
    return fr.stack_frame_sequence(t.frame_vectors)


def clean_frame_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.clean_frame_text(Tables(spark, tables_dir).frame_text)


def video_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.video_text(Tables(spark, tables_dir).frame_text)


def frame_text_maps(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    maps = tx.frame_text_maps(Tables(spark, tables_dir).frame_text)
    if out_path:
        tx.write_frame_text_maps(maps, out_path)
        return tx.read_frame_text_maps(spark, out_path)
    return maps


def attach_text(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    attached = tx.attach_text(t.annotations, t.frame_text)
    if out_path:
        tx.write_attached_csv(attached, out_path)
    return attached


def segment_text_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.segment_text_concat(ok_annotations(t), t.frame_vectors, t.frame_text)


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.tfidf_vocabulary(t.annotations, t.frame_text)


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.tfidf_vectors(t.annotations, t.frame_text)


def ocr_keyword_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.ocr_keyword_moments(t.frame_text, t.frame_vectors)


def ocr_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.ocr_label_agreement(ok_annotations(t),
                                  tx.ocr_keyword_moments(t.frame_text, t.frame_vectors))


def distinct_ocr_terms_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tx.distinct_ocr_terms_by_game(t.frame_text, t.videos)


def decode_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.decode_audio(Tables(spark, tables_dir).audio_chunks)


def conform_audio_16k(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    conformed = aud.conform_audio_16k(Tables(spark, tables_dir).audio_chunks)
    if out_path:
        aud.write_conformed(conformed, out_path)
        conformed = spark.read.parquet(out_path)
    return aud.conform_summary(conformed)


def mel_spectrogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.mel_spectrogram(Tables(spark, tables_dir).audio_chunks)


def log_mel_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.log_mel_db(aud.mel_spectrogram(Tables(spark, tables_dir).audio_chunks))


def video_audio_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.video_audio_means(aud.log_mel_db(aud.mel_spectrogram(t.audio_chunks)))


def segment_mfcc_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ranges = ok_annotations(t).select("media_id", "start_ms", "end_ms")
    return aud.segment_mfcc_means(t.audio_chunks, ranges).select(
        "media_id", "start_ms", "end_ms", F.col("n_hops").cast("bigint").alias("n_hops"), "mfcc")


def spike_plays(spark: SparkSession, tables_dir: str, seconds: int = 45) -> DataFrame:
    """Plays around a planted spike, found in the text on screen."""
    t = Tables(spark, tables_dir)
    return tx.spike_plays(t.frame_text, t.frame_vectors, seconds)


def summarize_clips(spark: SparkSession, tables_dir: str, generator_factory) -> DataFrame:
    """A summary of every curated highlight clip by the caller's text generator."""
    t = Tables(spark, tables_dir)
    clips = upsert_segment_labels(ok_annotations(t)).select("media_id", "start_ms", "end_ms", "label")
    texts = tx.segment_texts(clips, t.frame_vectors, t.frame_text).drop("n_texts")
    return tx.summarize_clips(clips.join(texts, ["media_id", "start_ms", "end_ms"]).join(t.videos.select("media_id", "game"), "media_id"),
                              generator_factory)
