"""Similarity search over labelled segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import frames as fr
from reelscope.operators import similarity as sim
from reelscope.plans.catalog import ok_annotations
from reelscope.sources.tables import Tables


def similar_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five most similar labelled segments of other videos, by image vector."""
    t = Tables(spark, tables_dir)
    items = fr.segment_image_means(ok_annotations(t), t.frame_vectors)
    return sim.similar_segments(items, k)
