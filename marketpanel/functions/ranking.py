"""Keep the first row(s) of each group under an ordering.

``top_k`` filters ``row_number() <= k`` over a window partitioned by the
group. Spark plans that as a partial ``WindowGroupLimit`` on each partition
before the shuffle, so a hot group sends at most ``k`` rows per partition
through the exchange, however many rows it holds. Spark does so for small ``k`` only;
``newest_k`` serves any ``k`` by a cutoff in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order).

    ``rank_col`` names a column that receives the 1-based position.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (a total order on the key's rows)."""
    return top_k(df, key, order, 1)


def newest_k(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    tie_order: Sequence[Column],
    k: int,
    bucket_micros: int = 3_600_000_000,
    rank_col: str | None = None,
) -> DataFrame:
    """The ``k`` newest rows of each group (newest ``time_col`` first, then
    ``tie_order``), without funnelling a hot group's history into one task.

    Rows are first counted per (group, time bucket), a small partially aggregated table. Per
    group, the cutoff bucket is the newest one at which the running count of
    newer-or-equal rows reaches ``k``; only rows at or after it can be among
    the newest ``k``. That prefilter leaves at most ``k - 1`` rows plus one
    bucket's rows per group for the final window, at the price of reading
    the input twice.
    """
    order = [F.col(time_col).desc(), *tie_order]
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer_first = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cutoffs = (
        counts.withColumn("_cum", F.sum("_n").over(newer_first))
        .filter(F.col("_cum") >= k)
        .groupBy(*group)
        .agg(F.max("_bucket").alias("_cutoff"))
    )
    kept = tagged.join(cutoffs, list(group), "left").filter(
        F.col("_cutoff").isNull() | (F.col("_bucket") >= F.col("_cutoff"))
    )
    out = top_k(kept, group, order, k, rank_col=rank_col)
    return out.drop("_bucket", "_cutoff")
