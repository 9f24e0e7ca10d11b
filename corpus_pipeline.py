"""Preparing a training corpus in five stages, from raw documents to a mix.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns the documents it keeps. ``run``
writes every stage's result to the shared work folder, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm import decontamination, jaccard_join, quality_rules, queries, secret_scan
from marketpanel.llm.storage import saved
from marketpanel.llm.tokens import word_count


def _whole() -> Column:
    """All columns of a row as one, so that no column of the documents clashes with one that a stage adds."""
    return F.struct("*").alias("document")


def passing_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of policy v1. Null and empty texts have too few words and go."""
    ledger = quality_rules.quality_ledger(docs.select("text", _whole()))
    return ledger.where(quality_rules.passes("v1")).select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Documents are told apart by id and text. Of equal rows, and of near copies
    that share the smallest id, one stays. Documents without words are no
    copies, nor are those without an id, which belong to no group's first.
    """
    groups = saved(jaccard_join.near_groups(docs), "near_groups")
    shared = groups.where("doc_id = component_id AND n_shingles > 0").select("doc_id", "text_digest").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_digest"))
    copies = groups.where("doc_id != component_id").select("doc_id", "text_digest").distinct()
    copies = copies.unionByName(shared.withColumn("place", place).where("place > 1").drop("place"))
    same = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_digest"])
    return docs.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"])


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none and stay."""
    found = saved(decontamination.leaks(docs, queries.table(spark, folder, "benchmark")), "benchmark_leaks")
    leaked = found.select("text_digest").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_digest"], "left_anti")


def with_secrets_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` counted anew."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    redacted = secret_scan.redact(docs.select("text", _whole()), ratios)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return redacted.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a weighted mix of sources takes, with how often it takes each (``copies``).

    Documents without words are never taken. A column ``copies`` of the documents is replaced.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _whole())
    kept = [F.col(f"document.`{c}`").alias(c) for c in docs.columns if c != "copies"]
    return queries.mixed_copies(sized).where("copies > 0").select(*kept, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", passing_quality_rules),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("secrets", with_secrets_removed),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
