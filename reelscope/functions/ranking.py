"""Dense row numbers over a whole table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in these bits


def row_rank(df: DataFrame, order_col: str, n_partitions: int | None = None,
             name: str = "rank") -> DataFrame:
    """Attach the 0-based position of each row in ``order_col`` order.

    The table is range-partitioned on the (unique) order column and sorted
    within partitions; each row's id then holds its partition and its
    position inside it.  Per-partition counts (one row per partition) give
    each partition's offset.  The ordered table is computed once: each
    evaluation would sample partition boundaries of its own.  Work and memory stay spread over the cluster.
    """
    if n_partitions is None:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_partitions, order_col)
               .sortWithinPartitions(order_col)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered.withColumn("_part", F.shiftrightunsigned("_mid", _LOCAL_BITS))
                          .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_mid", "_part", "_local", "_off"))
