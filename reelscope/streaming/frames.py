"""Structured Streaming over arriving frame rows.

Rows may arrive in any order and arbitrarily late, and the same frame may be
delivered more than once.  Deduplication therefore keeps every seen key in
the state store (RocksDB, so state lives on local disk and in checkpoints
rather than on the JVM heap) instead of dropping late rows by watermark.
All sinks are the exactly-once file sink or idempotent overwrites, and each
query has its own checkpoint, so a restarted job resumes without duplicating
or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.vectors import EMBEDDING_DIM, is_valid_vector
from reelscope.sources.tables import FRAME_VECTORS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FRAME_KEY = ["media_id", "frame_idx"]


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_frame_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Frame rows as a stream from a folder of Parquet files.

    ``file_glob`` restricts the files picked up (for example one table's file
    in a folder holding several tables).
    """
    reader = spark.readStream.schema(FRAME_VECTORS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def reject_reason():
    emb = F.col("embedding")
    return (F.when(emb.isNull(), "null_embedding")
            .when(F.size(emb) != EMBEDDING_DIM, "wrong_length")
            .otherwise("null_element"))


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def frame_stream_ingest(spark: SparkSession, source: str, out_dir: str,
                        checkpoint_dir: str, file_glob: str | None = None) -> DataFrame:
    """Keep each valid frame once per video; write malformed rows as rejects.

    Two queries over the same source: valid rows, deduplicated on
    (media_id, frame_idx), go to ``out_dir/frames``; every invalid input row
    goes to
    ``out_dir/rejects`` with its reason.  Both run until the source is
    drained (``availableNow``); re-running resumes from the checkpoints.
    """
    _use_rocksdb(spark)
    valid = is_valid_vector(F.col("embedding"))
    frames = read_frame_stream(spark, source, file_glob)
    kept = (frames.filter(valid).dropDuplicates(FRAME_KEY)
            .writeStream.format("parquet").option("path", f"{out_dir}/frames")
            .option("checkpointLocation", f"{checkpoint_dir}/frames")
            .trigger(availableNow=True).start())
    rejects = (read_frame_stream(spark, source, file_glob).filter(~valid)
               .withColumn("reason", reject_reason())
               .writeStream.format("parquet").option("path", f"{out_dir}/rejects")
               .option("checkpointLocation", f"{checkpoint_dir}/rejects")
               .trigger(availableNow=True).start())
    run_until_caught_up(kept)
    run_until_caught_up(rejects)
    return spark.read.schema(FRAME_VECTORS).parquet(f"{out_dir}/frames")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects")


def frame_arrivals_per_minute(spark: SparkSession, source: str, out_dir: str,
                              checkpoint_dir: str, file_glob: str | None = None) -> DataFrame:
    """Distinct frames per video and minute of arrival, as a final result.

    A frame counts in the minute of its earliest arrival, in whatever order its copies are
    delivered.  The stream keeps that time per frame and writes the frames whose time is new
    or earlier than before, one folder per micro-batch; a repeated batch replaces its own
    folder.  Counting then takes the earliest time written for each frame.
    """
    _use_rocksdb(spark)
    first = F.min("ingested_at").alias("ingested_at")
    path = f"{out_dir}/first_arrivals"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_until_caught_up(
        read_frame_stream(spark, source, file_glob).groupBy(*FRAME_KEY).agg(first)
        .writeStream.outputMode("update").foreachBatch(keep)
        .option("checkpointLocation", f"{checkpoint_dir}/first_arrivals")
        .trigger(availableNow=True).start())
    frames = spark.read.schema("media_id string, frame_idx bigint, ingested_at timestamp").parquet(path)
    return (frames.groupBy(*FRAME_KEY).agg(first)
            .groupBy("media_id", F.window("ingested_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_frames"))
            .select("media_id", F.col("w.start").alias("minute"), "n_frames"))
