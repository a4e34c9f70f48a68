"""Frame-vector pooling and stacking, plus image preparation and model runs.

Pooling uses JVM aggregates (MLlib's Summarizer) with partial aggregation,
so a video or segment with many frames never lands whole in one task.
Image preparation and caller-supplied models run in ``mapInPandas`` on
Arrow batches, with the model loaded once per Python worker.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.vectors import is_valid_vector, mean_vector, valid_frames
from reelscope.operators.timeline import range_join


def segment_image_means(ok: DataFrame, frames: DataFrame) -> DataFrame:
    """Mean valid embedding inside each distinct valid range (no frames: no row)."""
    segments = ok.select("media_id", "start_ms", "end_ms").distinct()
    vf = frames.filter(is_valid_vector(F.col("embedding"))).select("media_id", "frame_idx", "pts_ms", "embedding")
    # Few frames lie in a range: copies are dropped among those only.
    return (range_join(segments, vf).dropDuplicates(["media_id", "start_ms", "end_ms", "frame_idx"])
            .groupBy("media_id", "start_ms", "end_ms")
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 mean_vector(F.col("embedding")).alias("image_vec")))


def video_image_means(frames: DataFrame) -> DataFrame:
    """Mean valid embedding of each whole video."""
    return (valid_frames(frames).groupBy("media_id")
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 mean_vector(F.col("embedding")).alias("image_vec")))


def stack_frame_sequence(frames: DataFrame) -> DataFrame:
    """Each video's valid embeddings in frame order as one matrix.

    This materializes a whole video in one row, which is what a sequence
    model consumes; its size is bounded by the video's frame count.  For
    storage, :func:`write_sequence_store` keeps one row per time step.
    """
    vf = valid_frames(frames)
    return (vf.groupBy("media_id")
            .agg(F.array_sort(F.collect_list(F.struct("frame_idx", "embedding"))).alias("_s"),
                 F.min("frame_idx").alias("first_idx"), F.max("frame_idx").alias("last_idx"))
            .select("media_id", F.size("_s").cast("bigint").alias("n"), "first_idx", "last_idx",
                    F.transform("_s", lambda s: s["embedding"]).alias("seq")))


def write_sequence_store(frames: DataFrame, path: str) -> None:
    """Store valid frame vectors per video, one row per time step, by video."""
    (valid_frames(frames).select("media_id", "frame_idx", "pts_ms", "embedding")
     .repartition("media_id").sortWithinPartitions("media_id", "frame_idx")
     .write.mode("overwrite").parquet(path))


def read_sequence_store(spark, path: str) -> DataFrame:
    """Read a sequence store back as one sequence per video."""
    return stack_frame_sequence(spark.read.parquet(path).withColumn(
        "ingested_at", F.lit(None).cast("timestamp")))


# ---------------------------------------------------------------- images

# Channel statistics of the ImageNet training set, used by the common
# pretrained image models: per-channel mean and standard deviation (R, G, B).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)

PREPARED_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("frame_idx", T.LongType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("channel_mean", T.ArrayType(T.DoubleType())),
    T.StructField("channel_std", T.ArrayType(T.DoubleType())),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
])


@lru_cache(maxsize=64)
def _resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """(out x in) triangle-filter weights; the support widens when shrinking."""
    scale = in_size / out_size
    support = max(scale, 1.0)
    centers = (np.arange(out_size) + 0.5) * scale
    lo = np.floor(centers - support).astype(int)
    taps = int(np.ceil(2 * support)) + 2
    idx = lo[:, None] + np.arange(taps)[None, :]
    dist = (idx + 0.5 - centers[:, None]) / support
    w = np.clip(1.0 - np.abs(dist), 0.0, None)
    w = np.where((idx >= 0) & (idx < in_size), w, 0.0)
    w /= w.sum(axis=1, keepdims=True)
    m = np.zeros((out_size, in_size))
    rows = np.repeat(np.arange(out_size), taps)
    np.add.at(m, (rows, np.clip(idx, 0, in_size - 1).ravel()), w.ravel())
    return m


def _resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Antialiased bilinear resize of an HxWxC float image (separable, two products)."""
    h, w, c = img.shape
    rows = _resize_weights(h, out_h) @ img.reshape(h, w * c)            # out_h x (w*c)
    cols = _resize_weights(w, out_w) @ rows.reshape(out_h, w, c).transpose(1, 0, 2).reshape(w, -1)
    return cols.reshape(out_w, out_h, c).transpose(1, 0, 2)


def prepare_image(rgb: np.ndarray, resize_short: int = 256, crop: int = 224) -> np.ndarray:
    """Resize the short side, centre-crop a square and normalize channels.

    ``rgb`` is HxWx3 uint8 in R, G, B order; the result is 3 x crop x crop
    float32, channel first.  The long side becomes
    ``int(resize_short * long / short)`` and the crop offset is rounded half
    to even.
    """
    h, w = rgb.shape[:2]
    if h <= w:
        out_h, out_w = resize_short, int(resize_short * w / h)
    else:
        out_h, out_w = int(resize_short * h / w), resize_short
    img = _resize_bilinear(rgb.astype(np.float64), out_h, out_w)
    top = int(round((out_h - crop) / 2.0))
    left = int(round((out_w - crop) / 2.0))
    img = img[top:top + crop, left:left + crop, :] / 255.0
    img = (img - np.array(IMAGENET_MEAN)) / np.array(IMAGENET_STD)
    return img.transpose(2, 0, 1).astype(np.float32)


def decode_pixels(width: int, height: int, channels: int, data: bytes,
                  order: str = "rgb") -> np.ndarray:
    """Raw interleaved 8-bit pixels to HxWx3 RGB (grey is repeated, BGR swapped)."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        a = np.repeat(a, 3, axis=2)
    elif channels == 4:
        a = a[:, :, :3]
    if order == "bgr":
        a = a[:, :, ::-1]
    return a


def prepare_frames(images: DataFrame, resize_short: int = 256, crop: int = 224,
                   order: str = "rgb", keep_tensor: bool = True) -> DataFrame:
    """Model-ready tensors from decoded frames, with per-channel statistics.

    ``images``: media_id, frame_idx, width, height, n_channels, data (raw
    interleaved 8-bit pixels; ``order='bgr'`` for Spark's image source).
    ``keep_tensor=False`` returns only shapes and channel statistics, for
    checking a preprocessing run without moving 600 KB per frame.  Filter
    and sample frames before this step: Catalyst cannot push predicates
    through Python.
    """
    cols = images.select("media_id", "frame_idx", "width", "height", "n_channels", "data")

    def run(batches):
        for pdf in _parts(batches):
            shapes, means, stds, tensors = [], [], [], []
            for w, h, c, data in zip(pdf.width, pdf.height, pdf.n_channels, pdf.data):
                t = prepare_image(decode_pixels(int(w), int(h), int(c), data, order),
                                  resize_short, crop)
                shapes.append(list(t.shape))
                means.append(t.mean(axis=(1, 2)).astype(float).tolist())
                stds.append(t.std(axis=(1, 2)).astype(float).tolist())
                tensors.append(t.ravel() if keep_tensor else None)
            yield pd.DataFrame({"media_id": pdf.media_id, "frame_idx": pdf.frame_idx,
                                "shape": shapes, "channel_mean": means, "channel_std": stds,
                                "tensor": tensors})

    return cols.mapInPandas(run, PREPARED_SCHEMA)


# A prepared 224 x 224 frame takes 600 KB, so an Arrow batch is worked through in parts.
FRAMES_AT_ONCE = 64


def _parts(batches):
    """Arrow batches as frames of at most FRAMES_AT_ONCE rows."""
    for pdf in batches:
        for first in range(0, len(pdf), FRAMES_AT_ONCE):
            yield pdf.iloc[first:first + FRAMES_AT_ONCE]


EMBEDDED_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("frame_idx", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def _run_model(model, tensors: list, dim: int) -> list:
    """Run a model over tensors grouped by shape; returns one vector per tensor."""
    out = [None] * len(tensors)
    groups: dict = {}
    for i, t in enumerate(tensors):
        groups.setdefault(t.shape, []).append(i)
    for _, idx in groups.items():
        y = np.asarray(model(np.stack([tensors[i] for i in idx])), dtype=np.float32)
        if y.shape != (len(idx), dim):
            raise ValueError(f"model returned shape {y.shape}, expected {(len(idx), dim)}")
        for j, i in enumerate(idx):
            out[i] = y[j]
    return out


def embed_images(images: DataFrame, model_factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 dim: int, resize_short: int = 224, crop: int = 224, order: str = "rgb") -> DataFrame:
    """Prepare and embed frames in one Python pass, so pixels never cross a shuffle.

    ``model_factory`` is called once per Python worker and returns a function
    mapping a batch (N x 3 x crop x crop float32) to features (N x dim).
    """
    holder: dict = {}

    def run(batches):
        if "model" not in holder:
            holder["model"] = model_factory()
        for pdf in _parts(batches):
            tensors = [prepare_image(decode_pixels(int(w), int(h), int(c), d, order),
                                     resize_short, crop)
                       for w, h, c, d in zip(pdf.width, pdf.height, pdf.n_channels, pdf.data)]
            yield pd.DataFrame({"media_id": pdf.media_id, "frame_idx": pdf.frame_idx,
                                "embedding": _run_model(holder["model"], tensors, dim)})

    return (images.select("media_id", "frame_idx", "width", "height", "n_channels", "data")
            .mapInPandas(run, EMBEDDED_SCHEMA))


def embed_frames(prepared: DataFrame, model_factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 dim: int) -> DataFrame:
    """Run a caller-supplied image model on prepared tensors (with ``tensor`` kept).

    ``model_factory`` is called once per Python worker and returns a function
    mapping a batch (N x C x H x W float32) to features (N x dim).
    """
    holder: dict = {}

    def run(batches):
        if "model" not in holder:
            holder["model"] = model_factory()
        for pdf in _parts(batches):
            tensors = [np.asarray(t, dtype=np.float32).reshape([int(s) for s in shape])
                       for t, shape in zip(pdf["tensor"], pdf["shape"])]
            yield pd.DataFrame({"media_id": pdf.media_id, "frame_idx": pdf.frame_idx,
                                "embedding": _run_model(holder["model"], tensors, dim)})

    return prepared.select("media_id", "frame_idx", "tensor", "shape").mapInPandas(run, EMBEDDED_SCHEMA)


def recognize_frames(images: DataFrame,
                     recognizer_factory: Callable[[], Callable[[np.ndarray], str]],
                     on_error: str = "record", order: str = "rgb") -> DataFrame:
    """Run a caller-supplied text recognizer on every frame.

    Each frame gives its text, or with ``on_error='record'`` an empty text
    and the error message; ``on_error='raise'`` fails the job instead.
    """
    if on_error not in ("record", "raise"):
        raise ValueError("on_error must be 'record' or 'raise'")
    schema = T.StructType([
        T.StructField("media_id", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
    ])
    holder: dict = {}

    def run(batches):
        if "rec" not in holder:
            holder["rec"] = recognizer_factory()
        rec = holder["rec"]
        for pdf in batches:
            texts, errors = [], []
            for w, h, c, data in zip(pdf.width, pdf.height, pdf.n_channels, pdf.data):
                try:
                    texts.append(str(rec(decode_pixels(int(w), int(h), int(c), data, order))))
                    errors.append(None)
                except Exception as exc:
                    if on_error == "raise":
                        raise
                    texts.append("")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"media_id": pdf.media_id, "frame_idx": pdf.frame_idx,
                                "text": texts, "error": errors})

    return (images.select("media_id", "frame_idx", "width", "height", "n_channels", "data")
            .mapInPandas(run, schema))
