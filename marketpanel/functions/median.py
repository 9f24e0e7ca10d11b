"""Exact per-group median without collecting any group into one task.

Spark's ``median`` aggregate gathers a group's values in the task that
finalizes the group, so one very large group (a busy bar holding a large share
of all posts) would have to fit in a single task. Here equal values are counted
first, and each group's range of values is cut into ``SLICES``. Running counts
over the slices tell which of them hold the middle ranks, and running counts
over the distinct values of those slices tell the values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def _with(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, in which nulls are equal."""
    other = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(Column.__and__, [left[k].eqNullSafe(other[f"_of_{k}"]) for k in keys])
    return left.join(other, same).drop(*(f"_of_{k}" for k in keys))


def group_median(df: DataFrame, group: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """One row per group with a non-null ``value``: the exact median (the mean
    of the two middle values for an even count)."""
    keys = list(group)
    counted = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    spans = counted.groupBy(*keys).agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.sum("_c").alias("_n"))
    share = F.try_divide(F.col("_v") - F.col("_low"), F.col("_high") - F.col("_low"))
    sliced = _with(counted, spans, keys).withColumn("_slice", F.coalesce(F.floor(share * SLICES), F.lit(0)))

    def ranked(rows: DataFrame, by: str, within: Sequence[str]) -> DataFrame:
        """Rows with ``_before``, the rows of smaller ``by``, that hold a middle rank."""
        earlier = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_c").over(earlier), F.lit(0)) + F.col("_start")
        low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
        return rows.withColumn("_before", before).filter((F.col("_before") <= high) & (F.col("_before") + F.col("_c") > low))

    slices = sliced.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_c"), F.first("_n").alias("_n"))
    middle = ranked(slices.withColumn("_start", F.lit(0)), "_slice", keys).select(*keys, "_slice", F.col("_before").alias("_start"))
    values = ranked(_with(sliced, middle, [*keys, "_slice"]), "_v", [*keys, "_slice"])
    # One value holds both middle ranks, or two values hold one each.
    return values.groupBy(*keys).agg(F.avg("_v").alias(alias))
