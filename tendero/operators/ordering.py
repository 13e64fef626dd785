"""Exact order statistics without a single-task window.

A window with no partition key (a global rank, a running maximum over all
rows) makes Spark move every row into one task.  These operators get the same
answers in parallel: values are range-partitioned, each partition computes its
local positions, and a prefix sum over the per-partition totals (one row per
partition and group) gives every partition its offset.  A group spanning
several range partitions is split across them, so a hot group is never
handled by one task.

The range-partitioned data is checkpointed to the shared checkpoint folder, so
that the partition ids the offsets refer to stay fixed even if a stage is
recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "_range_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    for k in keys:
        joined = joined.drop(right[k])
    return joined


def _ranged(df: DataFrame, cols: Sequence[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).withColumn(_PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def value_positions(df: DataFrame, groups: Sequence[str], value: str,
                    partitions: int | None = None) -> DataFrame:
    """Per distinct (groups, value): how many rows hold it and how many rank below.

    Output columns: the group columns, ``value``, ``c`` (rows with this value
    in the group), ``below`` (rows of the group with a smaller value) and
    ``n`` (rows in the group).  Null values are left out.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count("*").alias("c"))
    ranged = _ranged(counts, [*groups, value], partitions)
    before = Window.partitionBy(_PART, *groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("c").over(before), F.lit(0)))
    totals = ranged.groupBy(*groups, _PART).agg(F.sum("c").alias("_pt"))
    prior = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, _PART,
        F.coalesce(F.sum("_pt").over(prior), F.lit(0)).alias("_off"),
        F.sum("_pt").over(Window.partitionBy(*groups)).alias("n"))
    joined = _null_safe_join(local, offsets, [*groups, _PART])
    return joined.select(*groups, value, "c", (F.col("_off") + F.col("_local")).alias("below"),
                         "n")


def running_max_before(df: DataFrame, order: str, value: str,
                       partitions: int | None = None) -> DataFrame:
    """Each row plus ``prior_max``: the largest ``value`` among rows with a smaller ``order``.

    ``order`` must be unique.  The first row gets null.
    """
    ranged = _ranged(df, [order], partitions)
    before = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value).over(before))
    part_max = ranged.groupBy(_PART).agg(F.max(value).alias("_pm"))
    prior = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: this window is over at most ``partitions`` rows.
    offsets = part_max.select(_PART, F.max("_pm").over(prior).alias("_carry"))
    joined = local.join(offsets, _PART, "inner")
    return joined.withColumn("prior_max", F.greatest("_local_max", "_carry")).drop(
        _PART, "_local_max", "_carry")


def group_median(df: DataFrame, groups: Sequence[str], value: str,
                 partitions: int | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Output: the group columns, ``median`` and ``n``.  ``groups`` must not be empty.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("group_median needs at least one group column")
    pos = value_positions(df, groups, value, partitions)
    lo_k = F.floor((F.col("n") + 1) / 2)
    hi_k = F.floor(F.col("n") / 2) + 1
    lo = pos.where((F.col("below") < lo_k) & (lo_k <= F.col("below") + F.col("c")))
    hi = pos.where((F.col("below") < hi_k) & (hi_k <= F.col("below") + F.col("c")))
    lo = lo.select(*groups, F.col(value).alias("_lo"), "n")
    hi = hi.select(*groups, F.col(value).alias("_hi"))
    both = _null_safe_join(lo, hi, groups)
    return both.select(*groups, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"), "n")
