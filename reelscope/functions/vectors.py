"""Array-valued feature columns: validity, pooling helpers, arg-max."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

EMBEDDING_DIM = 16


def is_valid_vector(vec: Column, dim: int = EMBEDDING_DIM) -> Column:
    """True when the array has exactly ``dim`` elements and none is NULL."""
    return F.coalesce(
        (F.size(vec) == dim) & ~F.exists(vec, lambda x: x.isNull()), F.lit(False))


def mean_vector(vec: Column) -> Column:
    """Element-wise mean aggregate of equal-length arrays, as array<double>.

    Runs as MLlib's Summarizer, a JVM aggregate with map-side partial
    aggregation, so a group's vectors are never collected in one place.
    """
    return vector_to_array(Summarizer.mean(array_to_vector(vec)))


def sum_vector(vec: Column) -> Column:
    """Element-wise sum aggregate of equal-length arrays, as array<double>."""
    return vector_to_array(Summarizer.sum(array_to_vector(vec)))


def argmax_index(vec: Column) -> Column:
    """0-based index of the largest element; the lowest index wins ties."""
    return (F.array_position(vec, F.array_max(vec)) - 1).cast("bigint")


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_fixed(a: Column, b: Column, dim: int) -> Column:
    """Dot product of two arrays of known length ``dim``, written out term by term.

    Plain arithmetic on array elements compiles into the generated code of
    the stage, unlike the lambda functions of :func:`dot`; use it in hot
    loops such as scoring candidate pairs.
    """
    terms = [a.getItem(i) * b.getItem(i) for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def to_double_array(vec: Column) -> Column:
    return vec.cast("array<double>")


def unique_frames(frames: DataFrame) -> DataFrame:
    """Frame rows once per (media_id, frame_idx); equal keys are exact copies."""
    return frames.dropDuplicates(["media_id", "frame_idx"])


def valid_frames(frames: DataFrame) -> DataFrame:
    """Frames with a well-formed embedding, copies removed."""
    return unique_frames(frames.filter(is_valid_vector(F.col("embedding"))))
