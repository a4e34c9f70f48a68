"""Hand-written cut lists: which cuts are still to do, and cutting them in steps that can resume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.keys import base_name, drop_suffix, range_key
from reelscope.functions.timecode import parse_clock_ms
from reelscope.operators.timeline import range_join
from reelscope.session import materialize


def cut_lines(lists: DataFrame, videos: DataFrame) -> DataFrame:
    """Every line of the lists (path, content), parsed: video path, start and end, parted by tabs.

    ``valid`` lines have just these three fields, a known video, and a start before their end.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^\\x{FEFF}", "")
    lines = lists.select(F.col("path").alias("list_path"), F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line")) \
        .where("line != ''").withColumn("line_no", F.col("line_no") + 1)
    fields = F.split("line", "\t")
    parsed = lines.withColumns({
        "stem": drop_suffix(base_name(fields[0])), "start": F.get(fields, F.lit(1)), "end": F.get(fields, F.lit(2)), "n_fields": F.size(fields)})
    parsed = parsed.withColumns({"start_ms": parse_clock_ms(F.col("start")), "end_ms": parse_clock_ms(F.col("end"))})
    known = videos.select(F.col("media_id")).distinct()
    valid = F.col("media_id").isNotNull() & (F.col("n_fields") == 3) & (F.col("start_ms") < F.col("end_ms"))
    return parsed.join(known, F.col("stem") == F.col("media_id"), "left").select(
        "list_path", "line_no", "line", "media_id", "start_ms", "end_ms", F.coalesce(valid, F.lit(False)).alias("valid"),
        F.concat(F.lit("segments/"), range_key(F.col("media_id"), F.col("start"), F.col("end")), F.lit(".webm")).alias("path"))


def pending_list_cuts(lines: DataFrame, cut_files: DataFrame) -> DataFrame:
    """One row per distinct output of the valid lines that the listing doesn't hold yet."""
    # Equal paths spell the same video and times.
    return lines.where("valid").select("path", "media_id", "start_ms", "end_ms").dropDuplicates(["path"]) \
        .join(cut_files.select("path"), "path", "left_anti")


def count_cut_frames(cuts: DataFrame, frames: DataFrame) -> DataFrame:
    """The cuts with ``n_frames``, the different frames inside; 0 if there are none."""
    inside = range_join(cuts, frames.select("media_id", "frame_idx", "pts_ms"))
    counts = inside.groupBy("path").agg(F.count_distinct("frame_idx").alias("n_frames"))
    return cuts.join(counts, "path", "left").select(
        "path", "media_id", "start_ms", "end_ms", F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames"))


def write_cuts(cuts: DataFrame, frames: DataFrame, out_path: str, cuts_at_once: int = 10_000) -> int:
    """Write each cut's frames under ``out_path``/frames, in a folder of its own; returns how many cuts were written.

    Cuts are written in steps, and each finished step is listed under ``out_path``/done.
    After a stop, only cuts that aren't listed are written; what an unlisted step had
    already written is replaced, so every cut is there once.
    """
    spark = cuts.sparkSession
    done_path = f"{out_path}/done"
    spark.createDataFrame([], "path string").write.mode("ignore").parquet(done_path)
    # Computed once: the steps below add to the list that this reads.
    pending = materialize(cuts.join(spark.read.schema("path string").parquet(done_path), "path", "left_anti"))
    n = pending.count()
    steps = math.ceil(n / cuts_at_once)
    for step in range(steps):
        part = pending.where(F.pmod(F.xxhash64("path"), F.lit(steps)) == step)
        inside = range_join(part, frames.select("media_id", "frame_idx", "pts_ms", "embedding")).dropDuplicates(["path", "frame_idx"])
        inside.withColumn("rel_ms", F.col("pts_ms") - F.col("start_ms")).drop("start_ms", "end_ms") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path").parquet(f"{out_path}/frames")
        part.select("path").write.mode("append").parquet(done_path)
    return n
