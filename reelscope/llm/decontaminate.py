"""Find benchmark text inside documents by the places of its rarest terms."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.stored import stored
from reelscope.session import materialize

# Everything that is neither an ASCII letter or digit nor a non-ASCII character.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def item_windows(benchmark: DataFrame, length: int, item_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Every run of ``length`` words of an item, or all words of a shorter one: (item, window)."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at")) \
        .select("item", F.slice("words", F.col("at"), length).alias("window")).distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", length: int = 10,
                      near_words: int = 8, query_block: int = 50_000) -> DataFrame:
    """Per document, the words inside benchmark phrases and the items they come from.

    The words of all documents are split once and stored.  Each phrase is looked up
    from its rarest term: the places of that term, moved back by its offset in the
    phrase, are the only possible starts, and the other terms are compared there.  A place where at least ``near_words``
    of the phrase's words stand close by, in any order, is a proximity match; it is
    looked up from several of the rarest terms, since any of them may be missing.
    Phrases are sent to all tasks in blocks of at most ``query_block``.

    Returns one row per input row, each judged by its own text: id, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and joined by commas),
    ``contaminated`` and ``n_near`` (items with a proximity match).  Null or empty
    text has no words; an empty benchmark hits nothing.  Ids
    may be null or repeated.
    """
    tokens = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                words_of(F.col(text_col)).alias("words")))
    items = materialize(item_windows(benchmark, length, item_col, item_text_col)
                        .withColumn("phrase", F.xxhash64("window")))
    phrases = items.groupBy("phrase").agg(F.first("window").alias("window"))
    terms = phrases.select(F.explode("window").alias("term")).distinct()
    blocks = max(1, -(-items.count() // query_block))
    part = F.pmod(F.col("phrase"), F.lit(blocks))

    def in_blocks(left: DataFrame, right: DataFrame, key: Column, on: str, then):
        """``then`` of the join with each block of ``right``, all together."""
        found = None
        for k in range(blocks):
            one = then(left.join(F.broadcast(right.where(F.pmod(key, F.lit(blocks)) == k)), on))
            found = one if found is None else found.unionByName(one)
        return found

    counts = in_blocks(tokens.select(F.explode("words").alias("term")), terms, F.xxhash64("term"), "term",
                       lambda df: df.groupBy("term").agg(F.count("*").alias("n")))
    offsets = phrases.select("phrase", "window", F.explode(F.array_distinct("window")).alias("term")) \
        .withColumn("offset", (F.array_position("window", F.col("term")) - 1).cast("int")) \
        .join(counts, "term", "left").fillna(0, ["n"])
    rarest = Window.partitionBy("phrase").orderBy("n", "term", "offset")
    # A proximity match has at least one of as many terms as may be missing, plus one.
    lookups = F.greatest(F.size(F.array_distinct("window")) - near_words, F.lit(0)) + 1
    keys = materialize(offsets.withColumn("rank", F.row_number().over(rarest)).where((F.col("rank") <= lookups) & (F.col("n") > 0))
                       .select("phrase", "window", "offset", "term", (F.col("rank") == 1).alias("first")))

    def starts(postings: DataFrame) -> DataFrame:
        around = F.slice("words", F.greatest(F.col("at") - length + 2, F.lit(1)), 2 * length - 1)
        exact = F.col("first") & (F.col("at") >= F.col("offset")) & (
            F.slice("words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)) + 1, F.size("window"))
            == F.col("window"))
        near = F.size(F.array_intersect(around, "window")) >= F.least(
            F.lit(near_words), F.size(F.array_distinct("window")))
        return postings.select("row", "phrase", (F.col("at") - F.col("offset")).alias("start"),
                               F.size("window").alias("n"), exact.alias("exact"), near.alias("near")) \
            .where("exact or near")

    postings = tokens.select("row", "words", F.posexplode("words").alias("at", "term"))
    matches = materialize(in_blocks(postings, keys, F.col("phrase"), "term", starts))
    hit = matches.where("exact").groupBy("row", "start").agg(F.max("n").alias("n")) \
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")) \
        .distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    found = matches.groupBy("row", "phrase").agg(F.max("exact").alias("exact")) \
        .join(items.select("phrase", "item"), "phrase") \
        .groupBy("row", "item").agg(F.max("exact").alias("exact")) \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                           F.count("*").alias("n_near"))
    sizes = tokens.select("row", "id", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(hit, "row", "left").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))
