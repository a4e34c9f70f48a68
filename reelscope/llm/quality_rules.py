"""Quality rules whose limits follow the collection: quantile sketches per language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.stored import stored

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Measures judged per group, each with the least spread that its limits assume: in a group
# whose texts hardly differ, a text may still lie this far from the others.
MEASURES = {"symbols_per_word": 0.1, "dup_line_share": 0.2, "repeat_share": 0.1, "word_length": 1.0}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """The text's words, split at ASCII white space; none for an empty text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of ``window`` words that the text has twice or more.

    Runs are compared by 64-bit hashes.  A text without repeats, the usual case, costs one
    pass; otherwise sorted hashes show which runs repeat, in n log n time.
    """
    def covered(starts: Column) -> Column:
        # Each run covers its own words up to where the next repeated run starts.
        return F.aggregate(
            F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1), p + window) - p)),
            F.lit(0), lambda total, part: total + part)

    def repeated(runs: Column) -> Column:
        def twin(run: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(runs, k - 1)["h"])
            return F.coalesce(run["h"] == before, F.lit(False)) | F.coalesce(run["h"] == F.get(runs, k + 1)["h"], F.lit(False))
        return let(F.sort_array(F.transform(F.filter(runs, twin), lambda run: run["p"])), covered)

    def hashed(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(F.sort_array(F.transform(h, lambda x, p: F.struct(x.alias("h"), p.alias("p")))), repeated)))

    return let(words, lambda w: F.when(F.size(w) < window, 0).otherwise(hashed(w))).cast("long")


def text_measures(docs: DataFrame, id_col: str, text_col: str, group_cols: tuple[str, ...]) -> DataFrame:
    """Counts per document, with its id as ``id`` and its group as ``group``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)])
                       .alias("group"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = let(text_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("words"),
                                                               repeated_words(w).alias("repeated")))
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("lines"),
                                                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("copies")))
    size = F.char_length("text")
    return rows.select(
        "id", "group", counts.alias("w"), line_counts.alias("l"),
        F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (size - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols")).select(
        "id", "group", F.col("w.words").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.copies").alias("n_dup_lines"), F.col("w.repeated").alias("n_repeat_words"), F.col("l.lines").alias("n_lines"))


def group_limits(measured: DataFrame, fence: float, min_rows: int) -> DataFrame:
    """The least and greatest value of each measure that a group's texts may have.

    Each group's values go into quantile sketches, which Spark merges across tasks.  The
    limits lie ``fence`` times the middle half's spread beyond the quartiles, so a minority
    of bad texts hardly moves them.  Groups of fewer than ``min_rows`` texts merge with all
    others of their first group column (the language), or, if that is small too, with all.
    """
    parts = measured.groupBy("group").agg(F.count("*").alias("rows"), *[
        F.kll_sketch_agg_double(name, 800).alias(name) for name in MEASURES])
    parts = stored(parts)

    def merged(*keys: Column) -> DataFrame:
        return parts.groupBy(*keys).agg(F.sum("rows").alias("rows"), *[
            F.kll_merge_agg_double(name).alias(name) for name in MEASURES])

    wide = merged(F.col("group.g0").alias("g0")).select("g0", F.struct("rows", *MEASURES).alias("wide"))
    whole = merged().select(F.struct("rows", *MEASURES)).scalar()
    own = F.struct("rows", *MEASURES)
    chosen = parts.select("group", own.alias("own")).join(wide, F.col("group.g0").eqNullSafe(F.col("g0"))) \
        .withColumn("whole", whole) \
        .select("group", F.when(F.col("own.rows") >= min_rows, F.col("own"))
                .when(F.col("wide.rows") >= min_rows, F.col("wide")).otherwise(F.col("whole")).alias("s"))
    limits = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(f"s.{name}"), F.lit(q)) for q in (0.25, 0.75))
        reach = fence * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"{name}_min"), (high + reach).alias(f"{name}_max")]
    return chosen.select(F.col("group").alias("limits_of"), *limits)


def judge_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   group_cols: tuple[str, ...] = ("lang", "source"), min_words: int = 20,
                   max_repeat_percent: int = 30, fence: float = 3.0, min_rows: int = 200) -> DataFrame:
    """Reject documents whose counts lie far outside those of their own language and source.

    Two rules are the same everywhere (``base_failed``): fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` percent of them in repeated runs.  Of the texts that
    pass, each group's quantile sketches give the limits for symbols per word, repeated
    lines, repeated runs and word length; see :func:`group_limits`.

    Returns one row per input row: the id, the counts (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``base_failed``, ``kept`` and
    ``failed_rules``, the measures outside their limits.  Null text counts as empty and fails.
    Null group values form a group of their own.  Rows that repeat an id are judged one by
    one; an empty table gives an empty result; other columns are ignored.  The sketches
    draw at random above some hundred rows, so a text right at a limit may fall either way.
    """
    counted = stored(text_measures(docs, id_col, text_col, group_cols))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measured = counted.withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words, "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words})
    limits = group_limits(measured.where("not base_failed"), fence, min_rows)
    failed = F.filter(F.array(*[
        F.when((F.col(name) < F.col(f"{name}_min")) | (F.col(name) > F.col(f"{name}_max")), F.lit(name))
        for name in MEASURES]), lambda name: name.isNotNull())
    # A group without limits has no text that passes the common rules.
    return measured.join(limits, F.col("group").eqNullSafe(F.col("limits_of")), "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))
