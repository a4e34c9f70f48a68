"""Intermediate results as tables of the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelscope.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Like a checkpoint, this cuts the lineage and outlives a lost executor.  The size of a
    table is known, too, so Spark broadcasts one that is small instead of shuffling both
    sides of a join, and reads many small files in one task.  Jobs of many rounds need that.
    The table stays in the shared folder, since the caller may read the result at any time.
    """
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
