"""Session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC timestamps, adaptive execution with
# skew handling, and Arrow batches small enough for wide vector rows and whole files.
# Parquet looks at the size of what it holds after 100 to 10,000 rows by default, which
# is gigabytes when each row has the text of a long video; and it stores a repeated text
# only once if the dictionary has room for it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size.row.check.min": "10",
    "parquet.block.size.row.check.max": "10",
    "parquet.dictionary.page.size": str(32 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings fixed when the session starts: pass them to the builder.  The
# checkpoint cleaner removes the files of intermediate results (see
# materialize) once nothing refers to them; without it they stay in the
# shared folder.
BUILD_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue  # static once a streaming query has run; set at build time
        spark.conf.set(key, value)
    return spark


def task_slots(spark: SparkSession) -> int:
    """Partitions for CPU-heavy Python stages: at least one per task slot.

    Adaptive execution merges small shuffle outputs by size, which would put
    a stage of heavy per-row work (FFTs, resampling, models) into a single
    task; a repartition to this explicit count is never merged.
    """
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For expensive intermediate results (Python FFTs, model passes) that a
    plan consumes more than once: Spark cannot reuse a Python stage across
    branches of one plan, so without this the work would run per branch.
    The reliable checkpoint also cuts the lineage, so a lost executor does
    not send recomputation back through the whole chain.
    """
    shared_dir(df.sparkSession)  # fail early with a clear message if unset
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Jobs never fall back to a machine-local temporary folder: on a
    cluster that would lose data with the executor that wrote it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that checkpoint or stage tables")
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, scratch_dir: str, package_dir: str | None = None) -> str:
    """Zip a package (by default this one) into ``scratch_dir`` and add it to
    the Python path of every executor, for clusters where it is not installed.

    Returns the path of the zip.  Installing the package in the executors'
    Python environment makes this unnecessary.
    """
    import os
    import zipfile

    root = package_dir or os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(scratch_dir, os.path.basename(root.rstrip("/")) + ".zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    return target
