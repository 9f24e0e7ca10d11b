"""Corpus jobs: each reads its tables from a folder and applies one operator.

Every job takes the session and a folder with one Parquet table per name
(``documents``, ``pages``, ``benchmark``, ``labels``) and covers all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    html_extraction,
    jaccard_join,
    license_scan,
    lm_scoring,
    nearest_vectors,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    url_filter,
)
from marketpanel.llm.storage import saved
from marketpanel.llm.tokens import word_count


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


URL_RULES = """
    SELECT * FROM VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules(verdict, host, path)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The deciding rule and verdict for the URL of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether policy v1 keeps it."""
    ledger = quality_rules.quality_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failed",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = saved(docs, "document_sizes")
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed_copies(docs).select("doc_id", "size", "source_size", "target", taken)


SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def mixed_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, the source's ``target`` and ``copies``, how often the mix takes a document."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_mixing.source_targets(source_mixing.cyclic_weights(sources, SOURCE_WEIGHTS))
    targets = saved(targets, "source_targets")
    goals = targets.select(F.col("source").alias("_of"), "source_size", "target")
    mixed = source_mixing.mix_sources(docs, targets)
    return mixed.join(goals, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those of which it holds a notice."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs, license_scan.known_licenses(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    measured = saved(quality_classifier.with_statistics(docs), "text_statistics").withColumn(
        "held_out", F.coalesce(remainder == 1, F.lit(False))
    )
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = (
        measured.where(~F.col("held_out"))
        .join(labels, "doc_id")
        .select("statistics", "label", F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part"))
    )
    scored = quality_classifier.score(measured, quality_classifier.fit(saved(labelled, "labelled_statistics")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_groups(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share they hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = saved(decontamination.leaks(docs, table(spark, folder, "benchmark")), "benchmark_leaks")
    digests = docs.select("doc_id", F.xxhash64("text").alias("text_digest"))
    return digests.join(found, "text_digest").select("doc_id", "item_id", "coverage")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document, learned from nine tenths of them."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "text"
    )
    return lm_scoring.score_texts(docs, docs.where(~F.col("held_out")).select("text"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order they may run."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and reordered for fill-in-the-middle training, with digests of the
    new text and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    digests = F.sha2("output", 256), F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digests[0].alias("output_sha256"), digests[1].alias("restored_sha256")
    )
