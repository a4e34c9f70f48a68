"""Exact duplicates, found through an extendible-hash index kept in the shared folder."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import materialize

SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACE_RUN, " ")


def _cell(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def hash_directory(index: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """Directory of an extendible-hash index: (cell, depth, bucket), and its bits.

    The directory starts with one bucket and doubles while a bucket holds more
    than ``bucket_rows`` entries; only the overfull buckets split.  It is worked
    out from counts per cell of the finest directory, so the entries are read
    once however often it doubles.
    """
    rows = index.count()
    bits = min(40, math.ceil(math.log2(max(1.0, rows / bucket_rows))) + 3)
    cells = index.groupBy(_cell(F.col("key"), bits).alias("cell")).agg(F.count("*").alias("rows"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))) \
        .withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    full = levels.groupBy("depth", "bucket").agg(F.sum("rows").alias("rows")) \
        .where((F.col("rows") > bucket_rows) & (F.col("depth") < bits)) \
        .select("depth", "bucket", F.lit(1).alias("splits"))
    # A cell's bucket is as deep as the number of its ancestors that split.
    directory = levels.join(full, ["depth", "bucket"], "left") \
        .groupBy("cell").agg(F.coalesce(F.sum("splits"), F.lit(0)).cast("int").alias("depth")) \
        .withColumn("bucket", F.expr(f"shiftleft(shiftrightunsigned(cell, {bits} - depth), {bits} - depth)"))
    return directory, bits


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = 100_000) -> DataFrame:
    """Group documents whose normalized texts are identical; the smallest id of a group stays.

    The index holds one entry per different text: its 64-bit key, its digest,
    the id that stays and the number of rows.  Copies are counted before any
    shuffle, so a text that fills a third of the collection is still one small
    entry per task.  Entries lie in buckets that own ranges of keys; texts that
    share a key are chained and told apart by their digest.  Each copy is then
    compared with the text that stays, byte by byte, and a difference fails the job.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.  Null text counts as empty text.  Rows that repeat an id
    share its fate.  A null id never stays when its text has another id.  An empty
    table gives an empty result; other columns are ignored.
    """
    text = normalized_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    entries = rows.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    index = materialize(entries.groupBy("key", "digest").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")))
    directory, bits = hash_directory(index, bucket_rows)
    index = materialize(
        index.withColumn("cell", _cell(F.col("key"), bits)).join(directory, "cell")
        .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "digest")
        .select("bucket", "key", "digest", "keep_id", "group_size"))

    copies = index.where("group_size > 1").select("key", "digest", "keep_id")
    copied = materialize(rows.withColumns({"key": F.xxhash64("text"), "digest": F.sha2("text", 256)})
                         .join(copies, ["key", "digest"]))
    kept = copied.where("id = keep_id").groupBy("key", "digest").agg(F.first("text").alias("kept_text"))
    differing = copied.where("id != keep_id").join(kept, ["key", "digest"]) \
        .where("text != kept_text").limit(1).count()
    if differing:
        raise RuntimeError("two different texts have the same key and digest")
    return entries.join(index, ["key", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
