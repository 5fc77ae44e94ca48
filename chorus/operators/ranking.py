"""Rankings and top-k per group that stay distributed.

``rank()`` over a window without ``partitionBy`` moves every row into one task, and a window
partitioned by a hot key sorts that key's rows in one task. These operators rank *distinct values*
instead, then join the ranks back, so the sorted data is the set of distinct (group, value) pairs:

* ``rank_desc`` ranks across the whole table: the distinct values are range-partitioned, each
  partition ranks its own values, and the per-partition counts (one row per partition, a proven
  bound) give each partition's offset;
* ``rank_desc_within`` ranks inside groups over the distinct (group, value) pairs.

Both give SQL ``rank()`` semantics: 1 + number of rows with a strictly larger value.
``top_k_within`` uses ``row_number() <= k``, which Spark plans as a window group limit that keeps
at most ``k`` rows per group on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``value`` is strictly larger (NULLs rank last)."""
    from chorus.session import checkpoint

    # Reliable checkpoints: the first keeps range sampling from recomputing the input, the second
    # fixes each value's partition, on which ranks and offsets must agree.
    counts = checkpoint(df.sparkSession, df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")))
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    order = F.col(value).desc_nulls_last()
    ranged = checkpoint(df.sparkSession, counts.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
    totals = local.groupBy("_pid").agg(F.sum("_cnt").alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    ranks = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").select(
        F.col(value).alias("_v"), (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left")
    return joined.drop("_v")


def rank_desc_within(df: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly larger ``value``."""
    group = list(group)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(out, (F.lit(1) + F.coalesce(F.sum("_cnt").over(w), F.lit(0))).cast("int"))
    keys = [*group, value]
    ranks = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in keys], F.col(out))
    joined = df.join(ranks, [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in keys], "left")
    return joined.drop(*[f"_r_{c}" for c in keys])


def top_k_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                 out: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k in ``out``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
