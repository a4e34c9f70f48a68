"""Input tables, read by name from a folder of Parquet files.

Each table has an explicit schema here, so a job never depends on schema
inference and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEOS = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("game", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("uploader", T.StringType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("ann_id", T.LongType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

FRAME_VECTORS = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("frame_idx", T.LongType()),
    T.StructField("pts_ms", T.LongType()),
    T.StructField("frame_file", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("ingested_at", T.TimestampType()),
])

FRAME_TEXT = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("frame_file", T.StringType()),
    T.StructField("text", T.StringType()),
])

AUDIO_CHUNKS = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("chunk_idx", T.LongType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("first_sample", T.LongType()),
    T.StructField("pcm", T.BinaryType()),
])

MEDIA_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("w", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

MODEL_CLASSES = T.StructType([
    T.StructField("label_idx", T.LongType()),
    T.StructField("label", T.StringType()),
])

FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

CUT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

SEGMENT_AUDIO = T.StructType([
    T.StructField("segment_id", T.StringType()),
    T.StructField("mfcc", T.ArrayType(T.FloatType())),
])

VIDEO_AUDIO = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("mel_db", T.ArrayType(T.FloatType())),
])

FUSION_TERMS = T.StructType([
    T.StructField("term_idx", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("idf", T.DoubleType()),
])

FUSION_WEIGHTS = T.StructType([
    T.StructField("label_idx", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("w", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

SCHEMAS = {
    "videos": VIDEOS,
    "annotations": ANNOTATIONS,
    "frame_vectors": FRAME_VECTORS,
    "frame_text": FRAME_TEXT,
    "audio_chunks": AUDIO_CHUNKS,
    "media_files": MEDIA_FILES,
    "model_weights": MODEL_WEIGHTS,
    "model_classes": MODEL_CLASSES,
    "label_files": FILES,
    "cut_files": CUT_FILES,
    "frame_images": FILES,
    "saved_files": FILES,
    "segment_audio": SEGMENT_AUDIO,
    "video_audio": VIDEO_AUDIO,
    "fusion_terms": FUSION_TERMS,
    "fusion_weights": FUSION_WEIGHTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_annotation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled ranges from CSV files with a header; every column stays text, so times keep their form.

    A byte order mark, either kind of line end, and quoted commas, quotes and
    line breaks are understood.  All files of one call share their column order.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def read_cut_list(spark: SparkSession, path: str) -> DataFrame:
    """The headerless, tab-separated cuts that ``write_cut_list`` writes."""
    return spark.read.schema("file_name string, start_time string, end_time string").csv(path, sep="\t")


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
