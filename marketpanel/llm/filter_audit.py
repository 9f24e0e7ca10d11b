"""What each of several text filters removes, in every order they may run.

All filters are judged once per text. The letters of those that a text fails
form its mask, and all questions about orders are answered from the number of
texts per mask, which add up over tasks.

One filter looks beyond its own text: it fails copies of a text with a smaller
id. A counting Bloom sketch finds most texts that occur once: every text counts
in two cells, and one that is alone in a cell has no copy. Only the others are
dealt by the digest of their whole text to find the smallest id of each. A full
sketch clears fewer texts but never a copy, so the result is exact at any size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.bit_filter import bit_filter, bits_for, in_filter
from marketpanel.llm.storage import saved
from marketpanel.llm.tokens import UPPER, words

#: Over ``text``, its ``words`` and their number ``n_words``.
TEXT_FILTERS: Mapping[str, str] = {
    "A": "n_words < 50",
    "B": "100 * size(array_distinct(words)) < 65 * n_words",
    "C": f"100 * length(regexp_replace(text, '[^{UPPER}]+', '')) > 5 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
COPY_FILTER = "E"


def maybe_repeated(texts: DataFrame, digest: str = "digest") -> DataFrame:
    """``texts`` with ``repeated``: false where the sketch proves that no other row has the 64-bit ``digest``."""
    bits = bits_for(texts.count())

    def cells(value: Column) -> list[Column]:
        return [value.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(value, 32).bitwiseAND(F.lit(bits - 1))]

    counted = texts.select(F.explode(F.array(*cells(F.col(digest)))).alias("cell")).groupBy("cell").count()
    shared = texts.sparkSession.sparkContext.broadcast(bit_filter(counted.where("count = 1"), "cell", bits))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = [in_filter(shared.value, batch.column(c).to_numpy()) for c in ("cell_1", "cell_2")]
            kept = batch.drop_columns(["cell_1", "cell_2"])
            yield kept.append_column("repeated", pa.array(~(alone[0] | alone[1])))

    first, second = cells(F.col(digest))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.withColumns({"cell_1": first, "cell_2": second}).mapInArrow(look_up, f"{schema}, repeated boolean")


def failed_filters(docs: DataFrame, key: str, text: str, part: str, filters: Mapping[str, str]) -> DataFrame:
    """``id``, ``part``, two digests of the text, and ``mask``, the letters of the ``filters`` that it fails."""
    measured = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumn("words", words(F.col("text")))
    measured = measured.withColumn("n_words", F.size("words"))
    mask = F.concat(*(F.when(F.expr(fails), letter).otherwise("") for letter, fails in filters.items()))
    return measured.select("id", "part", F.xxhash64("text").alias("digest"), F.unhex(F.sha2("text", 256)).alias("sha"), mask.alias("mask"))


def mask_counts(judged: DataFrame) -> DataFrame:
    """Rows per ``part`` and ``mask``, failing as a copy included: ``n``, and of these ``good`` and ``toxic``.

    All texts that may be repeated count as copies first; then those with the
    smallest id of their text are moved back. Both are sums, so a text that
    makes up much of the table never meets in one task.
    """
    copy = F.concat("mask", F.lit(COPY_FILTER))
    possible = F.col("repeated") & F.col("id").isNotNull()
    first = Window.partitionBy("sha").orderBy("id")
    firsts = judged.where(possible).withColumn("place", F.rank().over(first)).where("place = 1")
    moved = firsts.select("part", "good", "toxic", F.explode(F.array(F.struct("mask", F.lit(1).alias("n")), F.struct(copy.alias("mask"), F.lit(-1).alias("n")))).alias("m"))
    all_ = judged.select("part", F.when(possible, copy).otherwise(F.col("mask")).alias("mask"), F.lit(1).alias("n"), "good", "toxic")
    rows = all_.unionByName(moved.select("part", "m.*", "good", "toxic"))
    return rows.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def audit(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters ``letters`` and step, from the ``counts`` per mask."""
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(letters)))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    steps = parts.select("part", "masks", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    )
    own, before = F.substring("filter_order", F.col("step"), F.lit(1)), F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumns({"own": own, "before": before})

    def total(counted, what: str = "n", weight=lambda m: F.lit(1)) -> Column:
        """Sum of ``what`` over the masks for which ``counted`` holds."""
        return F.aggregate(F.filter("masks", counted), F.lit(0).cast("long"), lambda s, m: s + (m[what] * weight(m)).cast("long"))

    def fails(m: Column) -> Column:
        return F.contains(m["mask"], F.col("own"))

    def reached(m: Column) -> Column:
        return F.call_function("translate", m["mask"], F.col("before"), F.lit("")) == m["mask"]

    # Of all orders, a mask of s letters is removed by each of them in one of s.
    def share(m: Column) -> Column:
        return F.lit(math.factorial(len(letters))) / F.length(m["mask"])

    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda m: reached(m) & ~fails(m)).alias("kept"),
        total(lambda m: reached(m) & fails(m)).alias("removed"),
        total(lambda m: ~reached(m) & fails(m)).alias("redundant"),
        total(lambda m: m["mask"] == F.col("own")).alias("unique_fails"),
        total(lambda m: reached(m) & fails(m), "good").alias("good_lost"),
        total(lambda m: reached(m) & fails(m), "toxic").alias("toxic_lost"),
        total(fails, "n", share).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source",
    filters: Mapping[str, str] = TEXT_FILTERS,
) -> DataFrame:
    """How ``filters`` and the filter against copies act on ``docs``, per part, order and step.

    ``filters`` maps a letter to a condition that a text fails. ``labels`` has
    ``quality`` and ``toxic`` per ``key``; the larger one counts where a key
    repeats. A null text counts as empty and a null part as the empty string.
    Copies are rows whose text also occurs with a smaller key; rows without a
    key are never copies. Parts come from ``docs``, so an empty table gives no
    rows. Other columns are not read.
    """
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = saved(failed_filters(docs, key, text, part, filters), "failed_filters")
    marked = maybe_repeated(judged).join(marks, "id", "left").fillna(False, ["good", "toxic"])
    return audit(mask_counts(saved(marked, "judged_texts")), "".join(filters) + COPY_FILTER)
