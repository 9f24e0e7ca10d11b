"""Whole runs agree with their stages run one by one."""

from __future__ import annotations

from compare import assert_same_rows
from conftest import data_dir
from marketpanel import jobs
from marketpanel.sources import read_parquet

SF = "sf0.01"


def _written(summary):
    return {r.stage: r.location for r in summary.collect()}


def test_incremental_run_adds_only_unseen_posts(spark):
    d = data_dir(SF)
    summary = jobs.incremental_run(spark, d)
    rows = {r.stage: r for r in summary.collect()}
    t = jobs._t(spark, d)
    store = t.post_store
    posts = spark.read.parquet(rows["posts"].location)
    assert posts.count() == posts.select("platform", "post_id").distinct().count()
    assert posts.join(store, ["platform", "post_id"], "left_semi").count() == 0
    assert rows["posts"].rows == store.count() + posts.count()
    bars = read_parquet(spark, rows["bars"].location, "bar_store")
    expected = jobs.ingest_bars_incremental(spark, d)
    assert_same_rows(bars.collect(), bars.columns, expected.columns, expected.collect(), "bars")


def test_post_insert_report_matches_merge_counts(spark):
    d = data_dir(SF)
    t = jobs._t(spark, d)
    jobs.insert_new_posts(spark, d, tables=t)
    part = t.locations("post_store")[-1]
    report = spark.read.parquet(f"{part}_report")
    expected = jobs.post_merge_counts(spark, d)
    assert_same_rows(report.collect(), report.columns, expected.columns, expected.collect(), "report")


def test_ingest_report_counts_offered_and_added_rows(spark):
    d = data_dir(SF)
    t = jobs._t(spark, d)
    before = t.post_store.count()
    table = jobs.ingest_submissions(spark, d, tables=t)
    part = t.locations("post_store")[-1]
    report = spark.read.parquet(f"{part}_report").collect()[0]
    offered = jobs.normalize_submissions(spark, d).count()
    assert (report.offered, report.added) == (offered, table.count() - before)


def test_asset_subset_run_tags_and_searches_only_those_assets(spark):
    from pyspark.sql import functions as F

    d = data_dir(SF)
    rows = {r.stage: r for r in jobs.backfill_run(spark, d, assets=("ETH",), skip_bars=True).collect()}
    posts = spark.read.parquet(rows["posts"].location)
    tweets = {r.asset for r in posts.filter(F.col("platform") == "twitter").select("asset").distinct().collect()}
    forum = {r.asset for r in posts.filter(F.col("platform") == "reddit").select("asset").distinct().collect()}
    assert tweets <= {"ETH"} and forum <= {"ETH", None}
    assert "bars" not in rows
