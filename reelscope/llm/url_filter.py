"""Judge URLs by host rules and, where no rule fits, by two character language models."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.stored import stored
from reelscope.session import materialize

ORDER = 4          # characters of context
SMOOTHING = 2.0    # weight of the next shorter context, in observations
ALPHABET = 256     # of the uniform distribution below the shortest context
STEP = 0.01        # resolution of the calibrated threshold


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits.

    A rule is (verdict, "host/path").  It fits its host and all subdomains when
    the URL's path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _log_ratio(grams: DataFrame) -> DataFrame:
    """Per n-gram, log P(last character | context) under 'allow' minus that under 'block'.

    Each order's estimate is smoothed towards that of the next shorter context.
    """
    totals = grams.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    sides = ("allow", "block")

    def counted(rows: DataFrame, key: Column, name: str, suffix: str = "") -> DataFrame:
        return rows.groupBy(key.alias(name)).agg(*[F.sum(side).alias(side + suffix) for side in sides])

    out = counted(grams, F.expr("right(gram, 1)"), "gram").select(
        "gram", *[((F.col(side) + 1.0) / F.lit(float(totals[side] or 0) + ALPHABET)).alias(f"p_{side}") for side in sides])
    for k in range(1, ORDER + 1):
        # Sums are written before the joins: short contexts are few, and Spark broadcasts
        # them, so that those with a frequent letter are not dealt to one task.
        shorter = stored(out.withColumnRenamed("gram", "shorter"))
        seen = counted(grams, F.expr(f"right(gram, {k + 1})"), "gram")
        contexts = stored(counted(seen, F.expr(f"left(gram, {k})"), "context", "_all"))
        out = seen.join(shorter, F.expr(f"right(gram, {k})") == F.col("shorter")) \
            .join(contexts, F.expr(f"left(gram, {k})") == F.col("context")) \
            .select("gram", *[((F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"{side}_all") + SMOOTHING))
                              .alias(f"p_{side}") for side in sides])
    return out.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict per URL: that of its longest fitting rule, else that of the language models.

    The URLs that rules accept and reject train one character model each, with
    contexts of up to four characters.  A URL's score is the difference of its
    log-likelihoods per character.  One labelled URL in five, chosen by its hash,
    stays out of training; the threshold is the score that separates those best.

    Returns ``id, host, path, rule, verdict, score``.  A URL that is null or lacks
    ``://`` has an empty host and path and no rule.  Scores at the threshold, and all
    scores when one side has no examples, are allowed.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, said = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "said": said})
    # Equal addresses are scored once.
    places = urls.groupBy("host", "path").agg(F.first("said").alias("said")).withColumns({
        "held": F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0,
        "place": F.xxhash64("path", "host"),
        "line": F.concat(F.lit("\x02" * ORDER), "host", "path", F.lit("\x03"))})
    spots = places.select("place", "said", "held", "line", F.explode(
        F.sequence(F.lit(1), F.length("line") - ORDER)).alias("at")).select(
        "place", "said", "held", F.expr(f"substring(line, at, {ORDER + 1})").alias("gram"))
    learn = ~F.col("held")
    grams = materialize(spots.groupBy("gram").agg(
        F.count(F.when(learn & (F.col("said") == "allow"), 1)).alias("allow"),
        F.count(F.when(learn & (F.col("said") == "block"), 1)).alias("block")))
    scores = materialize(spots.join(_log_ratio(grams), "gram")
                         .groupBy("place").agg(F.avg("ratio").alias("score"), F.first("said").alias("said"),
                                               F.first("held").alias("held")))
    threshold = calibrated_threshold(scores.where("held and said is not null"))
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return urls.withColumn("place", F.xxhash64("path", "host")).join(scores.select("place", "score"), "place") \
        .select(F.col("id").alias(id_col), "host", "path", "rule",
                F.coalesce("said", verdict).alias("verdict"), "score")


def calibrated_threshold(scores: DataFrame) -> float:
    """The score with the smallest sum of both sides' error rates; 0 without examples of both."""
    bins = scores.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count(F.when(F.col("said") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("said") == "block", 1)).alias("block"))
    # Log-ratios per character lie within a few units of zero, so there are some thousand bins at most.
    table = sorted(bins.collect(), key=lambda r: r["bin"])
    good, bad = sum(r["allow"] for r in table), sum(r["block"] for r in table)
    if not good or not bad:
        return float("-inf")
    best, at, lost, caught = 1.0, table[0]["bin"], 0, 0
    for r, above in zip(table, table[1:]):
        lost, caught = lost + r["allow"], caught + r["block"]
        if (error := lost / good + 1 - caught / bad) < best:
            best, at = error, (r["bin"] + 1 + above["bin"]) / 2  # in the middle of the gap, if there is one
    return at * STEP
