"""Prepare a document collection for training: five stages, each over what the one before kept.

Every stage judges rows, not ids: it numbers the rows it gets, and an operator's decision
holds for the row with that number.  Ids may thus be null or repeated.  Null texts count as
empty; other columns pass through unread.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.decontaminate import benchmark_matches
from reelscope.llm.exact_dedup import exact_duplicates
from reelscope.llm.mixing import mix_to_targets
from reelscope.llm.near_dedup import near_duplicates
from reelscope.llm.quality import score_quality
from reelscope.llm.stored import stored
from reelscope.session import run_dir

FILE, ROW = "_file_path", "_row_number"


def place() -> Column:
    """The order of rows: by id, those without one last.  Of several rows the first stays."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW).alias("place")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row: that of its file, then its place there.

    Both stay the same however often the files are read, so nothing is copied.  ``docs`` is
    a table as Spark reads it, or part of its rows; what comes from elsewhere is written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs)
    path = F.col("_metadata.file_path").alias(FILE)
    files = stored(docs.select(path).distinct().withColumn("_file_number", F.row_number().over(Window.orderBy(FILE))))
    number = F.shiftleft(F.col("_file_number").cast("long"), 32) + F.col(ROW)
    return docs.select("*", path, F.col("_metadata.row_index").alias(ROW)).join(files, FILE) \
        .withColumn(ROW, number).drop(FILE, "_file_number")


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Those of the numbered ``rows`` whose numbers are in ``kept``, without the numbers."""
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows = numbered(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return only(rows, score_quality(rows, labels, row_col=ROW).where("predicted = 1"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of identical texts."""
    rows = numbered(docs)
    judged = exact_duplicates(rows.select(place(), "text"), id_col="place")
    return only(rows, judged.where("kept").select(f"place.{ROW}"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    rows = numbered(docs)
    classes = near_duplicates(rows, id_col=ROW).select(ROW, "class_id")
    first = rows.select("doc_id", ROW).join(classes, ROW).groupBy("class_id").agg(F.min(place()).alias("place"))
    return only(rows, first.select(f"place.{ROW}"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without phrases of the benchmark."""
    rows = numbered(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return only(rows, benchmark_matches(rows, benchmark, id_col=ROW).where("not contaminated"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics keep their target shares.

    Adds ``sample_weight``, how often a document counts.
    """
    rows = numbered(docs)
    drawn = mix_to_targets(rows, row_col=ROW).where("kept").select(ROW, F.col("weight").alias("sample_weight"))
    return rows.join(drawn, ROW).drop(ROW)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_class),
    ("benchmarks", free_of_benchmarks),
    ("mixture", mixed_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
