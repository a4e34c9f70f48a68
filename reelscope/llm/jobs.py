"""The operators over a folder of tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (collocations, decontaminate, exact_dedup, lm_scoring, main_text, mixing, near_dedup,
                           passage_dedup, quality, quality_rules, substring_dedup, url_filter, whitening)

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits a small masked language model of the collection."""
    return lm_scoring.score_documents(table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings that earlier documents have."""
    return substring_dedup.remove_repeated_substrings(table(spark, folder, "documents")).drop("kept")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold phrases of the benchmark."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages that earlier documents have."""
    return passage_dedup.remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to draw so that sources, languages and topics keep their target shares."""
    return mixing.mix_to_targets(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents lie within the limits of their language and source."""
    return quality_rules.judge_by_rules(table(spark, folder, "documents"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components, one row per component.

    Values are first placed on a grid of 1/64, so that sums over any number of vectors are
    exact.  ``deviation`` is n squared times the vector's squared distance from the mean;
    it is null where that doesn't fit into 64 bits.
    """
    given = F.col("embedding")
    grid = F.when(whitening.finite(given), F.transform(given, lambda v: F.floor(v.cast("double") * 64) + 1_000_000))
    rows = whitening.whiten(table(spark, folder, "embeddings").select("vec_id", grid.alias("embedding")))
    apart = F.zip_with("vector", "sums", lambda x, total: F.col("n") * x - total)
    squares = F.transform(apart, lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: F.try_add(total, square))
    return rows.select("vec_id", "n", deviation.alias("deviation"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that belong together, per language."""
    return collocations.mine_collocations(table(spark, folder, "documents"))
