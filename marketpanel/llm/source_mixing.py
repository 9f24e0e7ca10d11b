"""Choosing documents so that each source fills its share of a word budget.

``source_targets`` shares a budget among sources by weight, with a ceiling on
how often a source may be repeated. ``mix_sources`` then takes every document
of a source as many whole times as fit, and fills the rest of the target with
a subset of documents whose sizes add up to it: documents are counted by exact
size, a proportional part of each size is taken, and a knapsack over the sizes
left settles the remainder. Which documents of a size are taken follows from a
seeded hash, so the same rows always give the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one size are dealt into this many hash ranges; only the range
#: in which the choice ends is ranked document by document.
RANGES = 4096

#: Words of remaining budget that the knapsack settles exactly.
KNAPSACK_WORDS = 200_000


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """``sources`` with ``weight``, dealt in order of the names (by code point, null last)."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[(rank - 1) % len(weights)].cast("double"))


def source_targets(sizes: DataFrame, budget: Column | None = None, most: float = 3.0) -> DataFrame:
    """``sizes`` (one row per source: ``source_size``, ``weight``) with ``target``.

    A source gets its weight's share of the budget (by default all words), up
    to ``most`` times its size; what is cut off goes to the others by weight.
    Sources that reach their ceiling are those with the smallest ceiling per
    weight, so one running sum in that order finds them all.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("_ceiling", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumns(
        {
            "_ceiling": most * F.col("source_size") / F.col("weight"),
            "_budget": (F.sum("source_size").over(everything) if budget is None else budget).cast("double"),
        }
    )
    level = (F.col("_budget") - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The share per weight of the first source that stays below its ceiling holds for all after it.
    free = F.min(F.when(F.col("_ceiling") >= F.col("_level"), F.struct("_ceiling", "_level"))).over(everything)
    return (
        ranked.withColumn("_level", level)
        .withColumn("_free", free["_level"])
        .withColumn(
            "target",
            F.least(most * F.col("source_size"), F.coalesce(F.col("_free") * F.col("weight"), most * F.col("source_size"))),
        )
        .drop("_ceiling", "_budget", "_level", "_free")
    )


def subset_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come closest to ``budget`` from below.

    Takes the same part of every size first, then the largest that still fit
    until at most ``KNAPSACK_WORDS`` are missing, and settles those with a
    bounded knapsack whose reachable sums are the bits of one integer.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes, kind="stable")
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // int(sizes[i]) + 1, left // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in order[::-1]:
        spare, part = int(counts[i] - taken[i]), 1
        while spare > 0 and part * int(sizes[i]) <= left and not reach >> left & 1:
            part = min(part, spare)
            steps.append((i, part, reach))
            reach |= (reach << part * int(sizes[i])) & mask
            spare -= part
            part *= 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(sizes[i])
    return taken


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    taken = subset_counts(group["size"].to_numpy("int64"), group["docs"].to_numpy("int64"), int(group["rest"].iloc[0]))
    return group[["source", "size"]].assign(chosen=taken)


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0, most: int = 3) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``copies``, how often the mix takes the document.

    ``targets`` has ``source``, ``source_size`` and ``target``. A null source is
    a source of its own. Documents without words and sources without a target
    are taken zero times; no document is taken more than ``most`` times.
    Repeated rows count as documents of their own. The sizes of a source that
    meet in one task are its distinct ones, about the root of its words.
    """
    whole = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most))
    goals = targets.where(F.col("source_size") > 0).select(
        F.col("source").alias("_source"),
        whole.cast("int").alias("whole"),
        F.when(whole >= most, 0).otherwise(F.round(F.col("target") - whole * F.col("source_size"))).cast("long").alias("rest"),
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = docs.withColumns({"_order": order, "_range": F.shiftrightunsigned(order, 52).cast("int")})
    ranges = dealt.where(F.col("size") > 0).groupBy("source", "size", "_range").agg(F.count("*").alias("docs"))
    by_size = ranges.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    chosen = (
        by_size.join(goals, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size", "docs", "rest")
        .groupBy("source")
        .applyInPandas(_choose, "source string, size long, chosen long")
    )
    earlier = Window.partitionBy("source", "size").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["source", "size"]

    def same(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in on})
        match = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
        return left.join(renamed, match, "left").drop(*(f"_r_{c}" for c in on))

    room = same(
        ranges.withColumn("_before", F.coalesce(F.sum("docs").over(earlier), F.lit(0))), chosen, keys
    ).select(*keys, "_range", (F.col("chosen") - F.col("_before")).alias("_room"), F.col("docs").alias("_docs"))
    placed = same(dealt, room, [*keys, "_range"])
    # Whole ranges are taken or left; only documents of the last range taken from need a rank.
    split = (F.col("_room") > 0) & (F.col("_room") < F.col("_docs"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy("_order", "doc_id"))
    ranked = placed.where(split).withColumn("_extra", (rank <= F.col("_room")).cast("int"))
    settled = placed.where(~F.coalesce(split, F.lit(False))).withColumn(
        "_extra", F.coalesce((F.col("_room") >= F.col("_docs")).cast("int"), F.lit(0))
    )
    together = settled.unionByName(ranked)
    return (
        together.join(goals, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, F.coalesce(F.col("whole"), F.lit(0)) + F.col("_extra")).otherwise(0))
        .drop("_order", "_range", "_room", "_docs", "_extra", "_source", "whole", "rest")
    )
