"""Mix sources, languages and topics to target weights by iterative proportional fitting."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import materialize

# Topic of the first pattern that a text contains.
TOPICS = (
    ("legal", r"(?i)\b(licen[sc]e|copyright|all rights reserved|terms of (use|service))\b"),
    ("contact", r"[\w.+-]+@[\w-]+\.\w+|\+?\d[\d ()-]{8,}\d"),
    ("table", r"\S \| \S+ \| \S"),
)
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column, topics: Sequence[tuple[str, str]] = TOPICS) -> Column:
    """Name of the first topic whose pattern the text contains, else 'general'."""
    out = F.lit("general")
    for name, pattern in reversed(topics):
        out = F.when(F.coalesce(text, F.lit("")).rlike(pattern), name).otherwise(out)
    return out


def marginal_targets(cells: DataFrame, dimension: str, targets: Mapping[str, float] | None,
                     flatten: float) -> DataFrame:
    """(value, target share) of one dimension: as given, or its own shares raised to ``flatten``."""
    own = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("tokens"))
    if targets is None:
        weight = F.pow("tokens", F.lit(flatten))
    else:
        known = {r[0] for r in own.where(F.col(dimension).isin(list(targets))).select(dimension).collect()}
        if known != set(targets) and not own.isEmpty():
            raise ValueError(f"no document has the {dimension} {sorted(set(targets) - known)}")
        weight = F.lit(0.0)
        for value, share in targets.items():
            weight = F.when(F.col(dimension) == value, float(share)).otherwise(weight)
    shares = own.withColumn("w", weight)
    total = shares.agg(F.sum("w")).first()[0] or 1.0
    return shares.select(dimension, (F.col("w") / total).alias(f"{dimension}_target"))


def rake(cells: DataFrame, dimensions: Sequence[str], tolerance: float, most_rounds: int) -> DataFrame:
    """Scale cell weights to one dimension's target shares after another until all hold, or nothing gains any more."""
    out = cells.withColumn("weight", F.col("tokens").cast("double"))
    worst = float("inf")
    for _ in range(most_rounds):
        for name in dimensions:
            held = F.sum("weight").over(Window.partitionBy(name))
            out = out.withColumn("weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"{name}_target"), held), F.lit(0.0)))
        out = materialize(out)
        errors = [out.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"{name}_target")).alias("e"))
                  .agg(F.max("e")).first()[0] or 0.0 for name in dimensions]
        before, worst = worst, max(errors)
        if worst <= tolerance:
            return out
        if worst > 0.99 * before:
            break
    warnings.warn(f"the target shares can't all be met; the largest difference is {worst:.4f}")
    return out


def sampling_rate(cells: DataFrame, budget: float) -> float:
    """The factor by which weights become expected tokens, so that their sum, capped at what exists, is the budget."""
    low, high = 0.0, 1.0
    taken = lambda x: cells.agg(F.sum(F.least(F.col("tokens").cast("double"), F.col("weight") * x))).first()[0] or 0.0
    if budget >= taken(1e300):
        return float("inf")
    while taken(high) < budget:
        low, high = high, high * 8
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (middle, high) if taken(middle) < budget else (low, middle)
    return high


def mix_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", lang_col: str = "lang",
                   targets: Mapping[str, Mapping[str, float]] | None = None, flatten: float = 0.7,
                   share: float = 0.5, seed: int = 11, tolerance: float = 1e-3, most_rounds: int = 100,
                   row_col: str | None = None) -> DataFrame:
    """Choose documents so that tokens follow target shares of source, language and topic.

    ``targets`` maps a dimension to shares per value; a dimension without an entry takes
    its own shares raised to ``flatten``, which lifts small values.  The token counts of all
    combinations are raked to these marginals.  A document is then drawn with the
    probability that yields ``share`` of all tokens in those proportions, by a hash of its
    id and text.  Where a combination has too few tokens, all its documents are drawn
    and ``weight`` makes up for the rest.

    Returns one row per document: id, source, lang, topic, ``tokens``, ``probability``,
    ``weight`` (how often to count a drawn document) and ``kept``.  Null values form a value
    of their own, '(none)'.  Texts without words have no tokens and are not drawn.
    A value that ``targets`` leaves out of its dimension has no share, so its documents are
    not drawn; a named value that no document has is an error.  Targets that no weights
    can meet together are met as nearly as possible, with a warning.  ``row_col`` names a column of row numbers to return as
    well, where ids may be null or repeated.
    """
    none = F.lit("(none)")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.col(row_col) if row_col else F.lit(None)).cast("long").alias("row"), F.coalesce(F.col(source_col).cast("string"), none).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), none).alias("lang"), topic_of(text).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 30)).alias("draw"))
    rows = materialize(rows)
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    cells = materialize(cells)
    aims = cells
    for name in DIMENSIONS:
        aims = aims.join(marginal_targets(cells, name, (targets or {}).get(name), flatten), name)
    fitted = rake(aims, DIMENSIONS, tolerance, most_rounds)
    all_tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    rate = sampling_rate(fitted, share * all_tokens)
    wanted = F.col("weight") * rate / F.col("tokens") if rate < float("inf") else \
        F.when(F.col("weight") > 0, 1.0).otherwise(0.0)
    chances = fitted.select(*DIMENSIONS, F.least(wanted, F.lit(1.0)).alias("probability"),
                            F.greatest(wanted, F.lit(1.0)).alias("weight"))
    return rows.join(chances, list(DIMENSIONS), "left").select(
        F.col("id").alias(id_col), *([F.col("row").alias(row_col)] if row_col else []), *DIMENSIONS, "tokens",
        F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0).alias("probability"),
        F.coalesce("weight", F.lit(1.0)).alias("weight"),
        ((F.col("tokens") > 0) & (F.col("draw") < F.coalesce("probability", F.lit(0.0)) * (1 << 30))).alias("kept"))
