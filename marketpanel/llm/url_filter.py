"""Allow and block rules on URLs, matched through hashed expressions.

A rule is a host and a path. It fits a URL whose host is the rule's host or a
subdomain of it and whose path starts with the rule's path. Each URL is
expanded into every (host suffix, path prefix) that a rule could name, the
expressions meet the rules on the first 32 bits of their SHA-256, and the full
digest confirms the match. Of several fitting rules the longest wins; at equal
length the one with the longer host, then a block.

The join sees each distinct host and path once, so a page listed a million
times costs no more than one listed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.tokens import lower_ascii

#: Hex digits of the digest on which URLs and rules are joined.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix at a label border joined with the path's prefixes of ``path_lengths``."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))),
    )
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(
        F.transform(suffixes, lambda s: F.transform(lengths, lambda n: expression(s, F.substring(path, F.lit(1), n))))
    )


def expression(host: Column, path: Column) -> Column:
    """A line break can't occur in a host, so it keeps host and path apart in the digest."""
    return F.struct(
        F.sha2(F.concat(host, F.lit("\n"), path), 256).alias("digest"),
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
    )


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has ``verdict`` ('allow' or 'block'), ``host`` (lower case) and
    ``path`` (starting with a slash, or empty for any). Its distinct path
    lengths are read to the driver; there are no more of them than characters
    in the longest rule. A URL that no rule fits, a null URL included, gets a
    null ``rule`` and the ``default`` verdict. Rows are never merged or lost;
    columns of ``pages`` with the names of the new ones are replaced.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).where(F.col("path").isNotNull()).distinct().collect())
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    listed = rules.select(
        expression(F.col("host"), F.col("path"))["digest"].alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    sought = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), lengths)).alias("e"))
        .select("host", "path", "e.*", F.substring("e.digest", 1, PREFIX_DIGITS).alias("prefix"))
    )
    best = (
        sought.join(listed, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("length", "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("won"))
        .select("host", "path", "won.rule", "won.verdict")
    )
    return judged.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
