"""Streaming jobs run to completion over the frame table of a folder.

Outputs and checkpoints go to a fresh sub-folder of the shared folder named
by ``spark.checkpoint.dir``, so a lost executor or a restarted driver never
depends on a machine-local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.session import run_dir
from reelscope.sources.tables import table_path
from reelscope.streaming import frames as st


def _table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream one table from: (folder, file-name filter).

    A table written by Spark is a folder of part files, streamed as it is;
    a table stored as one file is picked out of the tables folder by name.
    """
    path = table_path(tables_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return path, None
    return tables_dir, path.rsplit("/", 1)[-1]


def frame_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "frame_stream_ingest")
    source, glob = _table_source(spark, tables_dir, "frame_vectors")
    return st.frame_stream_ingest(spark, source, f"{base}/out", f"{base}/checkpoints",
                                  file_glob=glob)


def frame_arrivals_per_minute(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "frame_arrivals_per_minute")
    source, glob = _table_source(spark, tables_dir, "frame_vectors")
    return st.frame_arrivals_per_minute(spark, source, f"{base}/out", f"{base}/checkpoints",
                                        file_glob=glob)
