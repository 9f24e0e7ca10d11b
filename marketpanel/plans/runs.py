"""End-to-end ingestion runs: landed records into stored tables, panel, checks, reports.

One run merges bars (backfill window or after each series' cursor), refreshes
the panel's price columns, adds new submissions and tweets from the feeds and
searches a collector would have made, runs the quality checks into the log
and reports coverage. Every stage is a DataFrame job over all assets at once;
a stage whose source is skipped leaves its table as it was. Each written
table version becomes the input of the later stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import config
from marketpanel.functions import top_k
from marketpanel.operators import bars as B
from marketpanel.operators import merge as M
from marketpanel.operators import panel as P
from marketpanel.operators import posts as PO
from marketpanel.operators import quality as Q
from marketpanel.operators import reports as R
from marketpanel.operators import search as SE
from marketpanel.plans.merges import merge_bar_store
from marketpanel.sources import Tables, new_location, write_new_version


@dataclass
class RunOptions:
    """What a run does.

    ``mode`` is ``backfill`` (bars of the lookback window, top-of-day feeds,
    ``archive_days['backfill']`` days of archive search) or ``incremental``
    (bars after each series' cursor, hot feeds, one day of archive search).
    ``assets`` restricts bars and searches to those assets and is the tag's
    candidate list for forum posts (untagged posts are still stored); the
    ``skip_*`` flags leave a source out. Feed caps are per community: ``general_limit``
    for the general communities, ``community_limit`` for the assets' own.
    """

    mode: str = "backfill"
    assets: tuple[str, ...] = config.ASSETS
    skip_bars: bool = False
    skip_reddit: bool = False
    skip_twitter: bool = False
    general_limit: int = 200
    community_limit: int = 100
    archive_days: dict = field(default_factory=lambda: {"backfill": 30, "incremental": 1})


def _feed_submissions(t: Tables, opts: RunOptions, now: int) -> DataFrame:
    """Submissions the feeds would return: general communities up to
    ``general_limit`` each, the assets' own communities up to
    ``community_limit`` each (``top`` of the day in backfill, ``hot`` after)."""
    subs = SE.latest_delivery(t.reddit_posts)
    if opts.mode == "backfill":
        subs = subs.filter((F.col("created_utc") >= now - config.DAY_SECONDS) & (F.col("created_utc") < now))
        order = [F.col("score").desc(), F.col("id").asc()]
    else:
        order = [F.col("hot_rank").asc(), F.col("id").asc()]
    general = subs.filter(F.col("subreddit").isin(*config.GENERAL_SUBREDDITS))
    own = sorted({c for a, cs in config.ASSET_SUBREDDITS if a in opts.assets for c in cs})
    mapped = subs.filter(F.col("subreddit").isin(*own))
    picked = top_k(general, ["subreddit"], order, opts.general_limit).unionByName(
        top_k(mapped, ["subreddit"], order, opts.community_limit)
    )
    return picked.dropDuplicates(["arrival_seq"])


def _report(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Write a report of the run and return where it is."""
    path = new_location(spark, name)
    rows.write.parquet(path)
    return path


def _bar_chain(spark: SparkSession, t: Tables, now: int, opts: RunOptions) -> list[tuple[str, str, list[str]]]:
    """Bars into the store, prices into the panel, checks into the log, bar coverage."""
    written = []
    if not opts.skip_bars:
        feed = t.bar_feed.filter(F.col("asset").isin(*opts.assets))
        bars = B.normalize_bars(feed, now)
        if opts.mode == "backfill":
            bars = B.backfill_bars(bars, now, config.BACKFILL_LOOKBACK_DAYS)
        else:
            bars = B.incremental_bars(bars, t.bar_store, now)
        written.append(("bars", "bar_store", [merge_bar_store(t, bars)]))
        path, _ = write_new_version(P.sync_price_panel(t.panel_state, t.bar_store, now), "panel_state")
        t.replace("panel_state", path)
        written.append(("panel", "panel_state", [path]))

    findings = _report(spark, Q.bar_findings(t.bar_store), "findings")
    written.append(("quality", "findings", [findings]))
    log = Q.upsert_quality_log(t.quality_log, spark.read.parquet(findings), now)
    path, _ = write_new_version(log, "quality_log")
    t.replace("quality_log", path)
    written.append(("quality", "quality_log", [path]))
    written.append(("coverage", "source_coverage_bars", [_report(spark, R.source_coverage_bars(t.bar_store), "source_coverage_bars")]))
    return written


def _post_chain(spark: SparkSession, t: Tables, now: int, opts: RunOptions) -> list[tuple[str, str, list[str]]]:
    """Feeds and searches into new posts, post coverage."""
    written = []
    offers = []
    if not opts.skip_reddit:
        rows = PO.submission_rows(_feed_submissions(t, opts, now), now, assets=opts.assets)
        offers.append(rows.withColumns({"offer_source": F.lit("submissions"), "source_rank": F.lit(0)}))
    if not opts.skip_twitter:
        archive = SE.archive_search_rows(
            t.archive_tweets, now, opts.archive_days[opts.mode], assets=opts.assets
        )
        offers.append(archive.withColumns({"offer_source": F.lit("archive"), "source_rank": F.lit(2)}))
        recent = SE.recent_search_rows(t.api_tweets, now, assets=opts.assets)
        offers.append(recent.withColumns({"offer_source": F.lit("api"), "source_rank": F.lit(3)}))
    if offers:
        offered = offers[0]
        for o in offers[1:]:
            offered = offered.unionByName(o)
        added = M.new_posts(t.post_store, offered).select(*PO.POST_COLUMNS)
        part = new_location(spark, "post_store_part")
        added.write.parquet(part)
        t.replace("post_store", [*t.locations("post_store"), part])
        written.append(("posts", "post_store", t.locations("post_store")))
    written.append(("coverage", "source_coverage_posts", [_report(spark, R.source_coverage_posts(t.post_store), "source_coverage_posts")]))
    return written


def run_ingestion(spark: SparkSession, data_dir: str, now: int, opts: RunOptions) -> DataFrame:
    """Run every stage and return one summary row per table and report written.

    The bar chain and the post chain share no table, so they run as
    concurrent Spark jobs from two threads; each chain's stages stay in order.
    """
    t = Tables(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        chains = [pool.submit(_bar_chain, spark, t, now, opts), pool.submit(_post_chain, spark, t, now, opts)]
        written = [w for chain in chains for w in chain.result()]

    summary = None
    for stage, table, paths in written:
        rows = spark.read.parquet(*paths).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(table).alias("table"), "rows", F.lit(paths[-1]).alias("location")
        )
        summary = rows if summary is None else summary.unionByName(rows)
    return summary
