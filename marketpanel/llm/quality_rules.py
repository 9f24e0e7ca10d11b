"""Text quality rules kept as a ledger of failure bits.

``quality_ledger`` measures every text once and stores, beside the
measurements, one bit for each rule that the text fails. A policy is a version
name and the set of rules it enforces, so a new policy, or the question what a
rule alone removes, needs only bit operations on the ledger and never the texts
again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.tokens import UPPER, words

#: Words of a run that counts as a repeat: 2 to the number of doubling steps in ``repeated_words``.
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: What each rule holds against a text, over the ledger's measurements. The
#: place in this list is the rule's bit; append new rules, never reorder.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines"),
    "shouting": lambda: 100 * F.col("n_capitals") > 40 * F.col("word_chars"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
}

#: Policy versions and the rules they enforce.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def rule_mask(names: Sequence[str]) -> int:
    places = list(RULES)
    return sum(1 << places.index(name) for name in set(names))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _chars_besides(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(tokens: Column) -> Column:
    """Words of ``tokens`` inside a run of ``REPEAT_WINDOW`` words that occurs at least twice.

    Runs are compared by 64-bit hash. Only texts that have an equal pair of
    runs are sorted to find where the runs lie.
    """

    def covered(places: Column) -> Column:
        step = F.transform(
            places,
            lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def in_pairs(runs: Column) -> Column:
        equal = F.filter(
            runs,
            lambda r, i: (r["run"] == F.get(runs, i + 1)["run"])
            | ((i > 0) & (r["run"] == F.get(runs, F.greatest(i - 1, F.lit(0)))["run"])),
        )
        return F.sort_array(F.transform(equal, lambda r: r["place"]))

    def of_runs(hashes: Column) -> Column:
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(_let(numbered, in_pairs), covered)
        )

    def runs_of(hashes: Column, steps: tuple[int, ...]) -> Column:
        """Hashes of runs twice as long at each step, cut to the whole runs."""
        if not steps:
            return _let(F.slice(hashes, F.lit(1), F.size(hashes) - (REPEAT_WINDOW - 1)), of_runs)
        longer = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + steps[0])))
        return _let(longer, lambda h: runs_of(h, steps[1:]))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= REPEAT_WINDOW, F.lit(0)).otherwise(_let(hashes, lambda h: runs_of(h, (1, 2, 4))))


def measurements(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        )

    def of_lines(n: Column) -> Column:
        return F.struct(
            F.size(n).cast("long").alias("n_lines"),
            (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        _let(words(text), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        _chars_besides(text, rf"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        _chars_besides(text, rf"[^{UPPER}]+").cast("long").alias("n_capitals"),
    )


LEDGER = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "failed")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of ``text`` and ``failed``, the bits of the rules it fails.

    Every row is kept; an empty or null text has zero counts and fails only
    rules on too few words. Columns of ``docs`` with the names in ``LEDGER``
    are replaced.
    """
    measured = docs.drop(*(c for c in LEDGER if c != text)).withColumn("_m", measurements(F.col(text)))
    flat = measured.select(
        *(F.col(c) for c in measured.columns if c != "_m"),
        "_m.words.*",
        "_m.lines.*",
        "_m.n_symbols",
        "_m.n_capitals",
    )
    bits = [F.when(rule(), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return flat.withColumn("failed", failed)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row fails none of the rules that ``policy`` enforces."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """For each policy and rule of it: texts that fail the rule, and texts that fail no other.

    The second number is what the policy would win back without the rule. One
    row per distinct bit pattern leaves the first aggregate, so all policies
    together cost one pass over the ledger.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("texts"))
    asked = F.array(
        *(
            F.struct(
                F.lit(version).alias("policy"),
                F.lit(name).alias("rule"),
                F.lit(rule_mask([name])).cast("long").alias("bit"),
                F.lit(rule_mask(rules)).cast("long").alias("mask"),
            )
            for version, rules in policies.items()
            for name in rules
        )
    )
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        patterns.select("failed", "texts", F.inline(asked))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("texts")).otherwise(0)).alias("fails"),
            F.sum(F.when(hit == F.col("bit"), F.col("texts")).otherwise(0)).alias("fails_alone"),
        )
    )
