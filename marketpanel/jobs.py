"""Runnable jobs: each reads the tables of a data directory and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, now=SNAPSHOT_NOW)``. Jobs
that merge into a stored table write the merged version to a fresh location
under the session's checkpoint folder and return it read back from there;
insert-only tables grow by appended parts. ``now`` is the as-of time of a run
in epoch seconds; the default is the as-of time of the landed snapshot the
data directory holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketpanel import config
from marketpanel.operators import bars as B
from marketpanel.operators import merge as M
from marketpanel.operators.model_scoring import ValenceSoftmaxModel, score_with_model, with_valence_sums
from marketpanel.operators import panel as P
from marketpanel.operators import posts as PO
from marketpanel.operators import quality as Q
from marketpanel.operators import reports as R
from marketpanel.operators import search as SE
from marketpanel.operators import sentiment as S
from marketpanel.operators import stats as ST
from marketpanel.plans.merges import merge_bar_store
from marketpanel.plans.replay import replay_incremental_runs
from marketpanel.plans.runs import RunOptions, run_ingestion
from marketpanel.sources import Tables, new_location, read_parquet, write_new_version

# As-of time of the landed snapshot: 2026-01-01 00:00:00 UTC.
SNAPSHOT_NOW = 1767225600
LEXICON_RUN_ID, MODEL_RUN_ID = "lexicon-run", "lexicon-softmax-run"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _quarantine(df: DataFrame, name: str) -> str:
    """Write rejected records with their reason to a fresh quarantine folder."""
    path = new_location(df.sparkSession, f"quarantine/{name}")
    df.write.parquet(path)
    return path


def _split(checked: DataFrame, name: str) -> DataFrame:
    """Write records that break a constraint apart from those that don't, and return all of them.

    ``rejected=true`` and ``rejected=false`` are folders of the written table, so
    a reader of either part opens only its files.
    """
    path = new_location(checked.sparkSession, f"conformed/{name}")
    checked.withColumn("rejected", F.col("violation").isNotNull()).write.partitionBy("rejected").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(*checked.columns)


# ── Bars ───────────────────────────────────────────────────────────────────


def conform_bars(spark, data_dir):
    """Each landed bar record with the constraint it breaks: a missing required value or
    unknown interval, or a key offered twice. Valid and rejected records are written apart."""
    return _split(B.conform_bars(_t(spark, data_dir).bar_feed), "bar_feed")


def normalize_bars(spark, data_dir, now=SNAPSHOT_NOW):
    """Valid landed bar records as bar rows stamped with ``now``; invalid records go to a
    quarantine folder with their reason."""
    feed = _t(spark, data_dir).bar_feed
    _quarantine(B.quarantined_bars(feed), "bar_feed")
    return B.normalize_bars(feed, now)


def bar_quarantine(spark, data_dir):
    """Landed bar records that cannot become bars, each with the reason."""
    return B.quarantined_bars(_t(spark, data_dir).bar_feed).select(
        "arrival_seq", "asset", "exchange", "interval", "fetched_at", "reason"
    )


def backfill_bars(spark, data_dir, now=SNAPSHOT_NOW, lookback_days=config.BACKFILL_LOOKBACK_DAYS):
    """Normalized landed bars opening within the backfill lookback window."""
    return B.backfill_bars(B.normalize_bars(_t(spark, data_dir).bar_feed, now), now, lookback_days)


def last_bar_cursor(spark, data_dir):
    """The latest stored open time per series (asset, exchange, interval)."""
    return B.last_bar_cursor(_t(spark, data_dir).bar_store)


def incremental_bars(spark, data_dir, now=SNAPSHOT_NOW):
    """Normalized landed bars after each series' stored cursor, or from the last 30 days for a
    new series."""
    t = _t(spark, data_dir)
    return B.incremental_bars(B.normalize_bars(t.bar_feed, now), t.bar_store, now)


def bar_shape_features(spark, data_dir):
    """Per stored bar: log dollar volume and (high - low) / open."""
    return B.bar_shape_features(_t(spark, data_dir).bar_store)


def price_momentum(spark, data_dir):
    """Per stored bar: log price change over the previous one and six rows of its series."""
    return B.price_momentum(_t(spark, data_dir).bar_store)


def forward_returns(spark, data_dir, now=SNAPSHOT_NOW):
    """Per panel-series bar: forward log returns over 1, 3, 6 and 12 bars at exact times."""
    return B.forward_returns(_t(spark, data_dir).bar_store, now)


def realized_volatility(spark, data_dir):
    """Per panel-series bar: six-bar sample standard deviation of one-bar log returns."""
    return B.realized_volatility(_t(spark, data_dir).bar_store)


def latest_bars(spark, data_dir):
    """The whole latest stored bar of each asset across exchanges and intervals."""
    return B.latest_bars(_t(spark, data_dir).bar_store)


def upsert_bars(spark, data_dir):
    """Merge every valid landed bar (stamped with its fetch time) into the stored
    bars, write the merged table to a new location and report the counts."""
    t = _t(spark, data_dir)
    batch = B.normalize_bars(t.bar_feed, F.col("fetched_at"))
    return _merge_bars(t, batch)


def bar_merge_report(store: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: bar rows offered and keys the store did not hold."""
    offered = batch.select(F.lit(1).alias("o"), F.lit(0).alias("n"))
    new = M.new_bar_keys(store, batch).select(F.lit(0).alias("o"), F.lit(1).alias("n"))
    return offered.unionByName(new).agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("offered"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("new_keys"),
    )


def _merge_bars(t: Tables, batch: DataFrame) -> DataFrame:
    """Merge a bar batch into the stored bars, write a one-row report (offered
    rows, new keys) beside what was written, and return the table."""
    report = bar_merge_report(t.bar_store, batch)
    report.write.parquet(f"{merge_bar_store(t, batch)}_report")
    return t.bar_store


def ingest_bars_batch(spark, data_dir, now=SNAPSHOT_NOW, lookback_days=config.BACKFILL_LOOKBACK_DAYS,
                      tables: Tables | None = None):
    """Backfill bar stage: parse, quarantine invalid records, keep the lookback
    window, merge with the newest record winning, write the merged table."""
    t = tables or _t(spark, data_dir)
    feed = t.bar_feed
    _quarantine(B.quarantined_bars(feed), "bar_feed")
    batch = B.backfill_bars(B.normalize_bars(feed, now), now, lookback_days)
    return _merge_bars(t, batch)


def ingest_bars_incremental(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Incremental bar stage: only bars after each series' stored cursor."""
    t = tables or _t(spark, data_dir)
    feed = t.bar_feed
    _quarantine(B.quarantined_bars(feed), "bar_feed")
    batch = B.incremental_bars(B.normalize_bars(feed, now), t.bar_store, now)
    return _merge_bars(t, batch)


def replay_incremental_bar_runs(spark, data_dir):
    """Landed bar deliveries replayed as hourly incremental runs, in order."""
    t = _t(spark, data_dir)
    return replay_incremental_runs(t.bar_store, t.bar_feed)


# ── Quality ────────────────────────────────────────────────────────────────


def dq_zero_volume(spark, data_dir):
    """Stored bars with zero or missing volume."""
    return Q.dq_zero_volume(_t(spark, data_dir).bar_store)


def dq_ohlc_invalid(spark, data_dir):
    """Stored bars whose high is below the low or whose open or close is not positive."""
    return Q.dq_ohlc_invalid(_t(spark, data_dir).bar_store)


def dq_duplicate_bar(spark, data_dir):
    """Asset and open-time pairs stored more than once, whatever the exchange or interval."""
    return Q.dq_duplicate_bar(_t(spark, data_dir).bar_store)


def dq_price_gap(spark, data_dir):
    """Panel-series bars whose close jumps over 3x or under 0.33x the previous close."""
    return Q.dq_price_gap(_t(spark, data_dir).bar_store)


def dq_time_gap(spark, data_dir):
    """Panel-series bars opening more than 8 hours after the previous bar."""
    return Q.dq_time_gap(_t(spark, data_dir).bar_store)


def upsert_quality_log(spark, data_dir, now=SNAPSHOT_NOW):
    """Current bar findings stamped with ``now`` and merged into the quality log (written to a
    new location)."""
    t = _t(spark, data_dir)
    merged = Q.upsert_quality_log(t.quality_log, Q.bar_findings(t.bar_store), now)
    _, table = write_new_version(merged, "quality_log")
    return table


def run_quality_checks(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Run the five checks, merge findings into the log (written to a new
    location) and return one row: findings of this call and rows in the log."""
    t = tables or _t(spark, data_dir)
    found = new_location(spark, "findings")
    Q.bar_findings(t.bar_store).write.parquet(found)
    findings = spark.read.parquet(found)
    path, log = write_new_version(Q.upsert_quality_log(t.quality_log, findings, now), "quality_log")
    t.replace("quality_log", path)
    counted = findings.select(F.lit(1).alias("f"), F.lit(0).alias("l")).unionByName(
        log.select(F.lit(0).alias("f"), F.lit(1).alias("l"))
    )
    return counted.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("findings"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("log_rows"),
    )


def dq_zscore_outliers(spark, data_dir, now=SNAPSHOT_NOW, model_name=config.DEFAULT_MODEL):
    """Price and sentiment outliers more than 4 standard deviations from the asset's mean."""
    t = _t(spark, data_dir)
    return Q.dq_zscore_outliers(t.bar_store, sentiment_of_all_platforms(t, now), model_name)


# ── Reports ────────────────────────────────────────────────────────────────


def clean_panel(spark, data_dir):
    """Panel rows with price, with sentiment and of high sentiment quality."""
    return R.clean_panel(_t(spark, data_dir).panel_state)


def coverage_summary(spark, data_dir):
    """Per asset: panel bars, bars with price, sentiment or both, mean posts per bar, first and
    last bar."""
    return R.coverage_summary(_t(spark, data_dir).panel_state)


def source_coverage_bars(spark, data_dir):
    """Per asset: panel-series bars and the UTC dates of the first and last."""
    return R.source_coverage_bars(_t(spark, data_dir).bar_store)


def source_coverage_posts(spark, data_dir):
    """Per asset and platform: tagged stored posts and the UTC dates of the first and last."""
    return R.source_coverage_posts(_t(spark, data_dir).post_store)


# ── Panel ──────────────────────────────────────────────────────────────────


def price_feature_panel(spark, data_dir, now=SNAPSHOT_NOW):
    """From landed bars alone: the newest record per key of the panel series,
    as panel rows with prices and price features."""
    bars = M.latest_bar_per_key(B.normalize_bars(_t(spark, data_dir).bar_feed, now))
    return P.price_feature_panel(bars, now)


def sync_price_panel(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Panel-series prices and price features upserted into the panel, other columns kept
    (written to a new location)."""
    t = tables or _t(spark, data_dir)
    path, table = write_new_version(P.sync_price_panel(t.panel_state, t.bar_store, now), "panel_state")
    t.replace("panel_state", path)
    return table


def refresh_panel_after_merge(spark, data_dir, now=SNAPSHOT_NOW):
    """Merge landed bars (backfill stage), then bring the panel's price columns
    up to date from the merged bar table and write the refreshed panel."""
    t = _t(spark, data_dir)
    ingest_bars_batch(spark, data_dir, now, tables=t)
    return sync_price_panel(spark, data_dir, now, tables=t)


def _scored(t: Tables) -> DataFrame:
    return S.scored_posts(t.post_store, S.latest_post_scores(t.post_scores, t.score_runs))


def sentiment_of_all_platforms(t: Tables, now: int) -> DataFrame:
    """Sentiment bars per platform and over all platforms."""
    return S.sentiment_all_platforms(_scored(t), now)


def research_panel(spark, data_dir, now=SNAPSHOT_NOW, model_name=config.DEFAULT_MODEL,
                   tables: Tables | None = None):
    """Build the research panel for one model and write it."""
    t = tables or _t(spark, data_dir)
    senti = S.with_sentiment_velocity(sentiment_of_all_platforms(t, now))
    panel = P.research_panel(t.bar_store, senti, model_name, now)
    path, table = write_new_version(panel, "panel_state")
    t.replace("panel_state", path)
    return table


# ── Posts ──────────────────────────────────────────────────────────────────


def normalize_submissions(spark, data_dir, now=SNAPSHOT_NOW):
    """Landed forum submissions as post rows: stripped title and body, length filter, asset
    tag, 4,000-character cut."""
    return PO.normalize_submissions(_t(spark, data_dir).reddit_posts, now)


def normalize_comments(spark, data_dir, now=SNAPSHOT_NOW):
    """Landed forum comments as post rows: prefixed id, length filter, asset tag,
    2,000-character cut."""
    return PO.normalize_comments(_t(spark, data_dir).reddit_comments, now)


def normalize_archive_tweets(spark, data_dir, now=SNAPSHOT_NOW):
    """Landed archive-search tweets as post rows, tagged with the searched asset."""
    return PO.normalize_archive_tweets(_t(spark, data_dir).archive_tweets, now)


def normalize_api_tweets(spark, data_dir, now=SNAPSHOT_NOW):
    """Landed recent tweets as post rows, without a length filter."""
    return PO.normalize_api_tweets(_t(spark, data_dir).api_tweets, now)


def conform_posts(spark, data_dir):
    """Landed recent tweets with default post columns and the constraint each record breaks. Valid
    and rejected records are written apart."""
    return _split(PO.conform_posts(_t(spark, data_dir).api_tweets), "api_tweets")


def tag_asset(spark, data_dir):
    """Each stored post's asset tag from its text."""
    return PO.tag_posts(_t(spark, data_dir).post_store)


def post_activity_bars(spark, data_dir):
    """Per asset, 4-hour bar and platform: tagged posts, summed engagement and distinct authors."""
    return PO.post_activity_bars(_t(spark, data_dir).post_store)


def _offered(t: Tables, now: int, sources=("submissions", "comments", "archive", "api")) -> DataFrame:
    return M.offered_posts(
        t.reddit_posts if "submissions" in sources else None,
        t.reddit_comments if "comments" in sources else None,
        t.archive_tweets if "archive" in sources else None,
        t.api_tweets if "api" in sources else None,
        now,
    )


def append_posts(t: Tables, added: DataFrame, extra: tuple[str, ...] = ()) -> tuple[str, DataFrame]:
    """Append new post rows as a fresh part of the post table and return the
    part's location and the whole table (stored parts plus the new one).
    Stored parts are not rewritten. ``extra`` columns are kept in the part
    file for reporting; table reads apply the post schema and skip them."""
    path = new_location(added.sparkSession, "post_store_part")
    added.select(*PO.POST_COLUMNS, *extra).write.parquet(path)
    t.replace("post_store", [*t.locations("post_store"), path])
    return path, t.post_store


def insert_new_posts(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Merge posts of all four landed sources; a stored key never changes.

    Writes the new rows as an appended part and, beside it, a report of rows
    offered and added per source. Both counts are observed while the part is
    written (``DataFrame.observe``), so the report costs no extra pass."""
    t = tables or _t(spark, data_dir)

    def per_source(df: DataFrame, label: str) -> tuple[Observation, DataFrame]:
        seen = Observation(label)
        counts = [F.count(F.when(F.col("offer_source") == src, 1)).alias(src) for src in M.POST_SOURCES]
        return seen, df.observe(seen, *counts)

    offered_seen, offered = per_source(_offered(t, now), "offered")
    added_seen, added = per_source(M.new_posts(t.post_store, offered), "added")
    path, table = append_posts(t, added)
    offered_n, added_n = offered_seen.get, added_seen.get
    report = [(src, int(offered_n[src]), int(added_n[src])) for src in M.POST_SOURCES]
    spark.createDataFrame(report, "source string, offered long, added long").write.parquet(f"{path}_report")
    return table


def post_merge_counts(spark, data_dir, now=SNAPSHOT_NOW):
    """Per landed post source: rows offered to the post table and rows that would be new."""
    t = _t(spark, data_dir)
    return M.post_merge_counts(t.post_store, _offered(t, now))


def _ingest(t: Tables, rows: DataFrame, platform: str) -> DataFrame:
    """Append the first record of each unseen key as a new part, with a report
    of rows offered and added observed while the part is written."""
    offered_seen, added_seen = Observation("offered"), Observation("added")
    rows = rows.observe(offered_seen, F.count(F.lit(1)).alias("n"))
    store = t.post_store
    added = M.first_record_per_id(rows).join(store.select("platform", "post_id"), ["platform", "post_id"], "left_anti")
    path, table = append_posts(t, added.observe(added_seen, F.count(F.lit(1)).alias("n")))
    report = [(int(offered_seen.get["n"]), int(added_seen.get["n"]))]
    t.spark.createDataFrame(report, "offered long, added long").write.parquet(f"{path}_report")
    return table


def ingest_submissions(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Parsed submissions whose key is new, appended to the post table."""
    t = tables or _t(spark, data_dir)
    return _ingest(t, PO.submission_rows(t.reddit_posts, now), "reddit")


def ingest_comments(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Parsed comments whose key is new, appended to the post table."""
    t = tables or _t(spark, data_dir)
    return _ingest(t, PO.comment_rows(t.reddit_comments, now), "reddit")


def ingest_archive_tweets(spark, data_dir, now=SNAPSHOT_NOW, tables: Tables | None = None):
    """Archive tweets the search keeps, parsed; new keys appended to the post table."""
    t = tables or _t(spark, data_dir)
    records = SE.archive_ingest_filter(t.archive_tweets)
    return _ingest(t, PO.archive_tweet_rows(records, now), "twitter")


def ingest_api_tweets(spark, data_dir, now=SNAPSHOT_NOW, hours_back=config.RECENT_HOURS,
                      tables: Tables | None = None):
    """Recent tweets of the last hours, parsed; new keys appended to the post table."""
    t = tables or _t(spark, data_dir)
    records = SE.recent_ingest_filter(t.api_tweets, now, hours_back)
    return _ingest(t, PO.api_tweet_rows(records, now), "twitter")


# ── Feeds and searches ─────────────────────────────────────────────────────


def subreddit_feed_hot(spark, data_dir, now=SNAPSHOT_NOW):
    """Each community's 100 hottest submissions, parsed into posts."""
    return SE.subreddit_feed(_t(spark, data_dir).reddit_posts, "hot", now)


def subreddit_feed_top(spark, data_dir, now=SNAPSHOT_NOW):
    """Each community's 100 highest-scored submissions of the last day, parsed into posts."""
    return SE.subreddit_feed(_t(spark, data_dir).reddit_posts, "top", now, time_filter="day")


def thread_comments(spark, data_dir, now=SNAPSHOT_NOW):
    """The first 20 top-level comments of each community's 50 hottest submissions, parsed into
    posts."""
    t = _t(spark, data_dir)
    return SE.thread_comments(t.reddit_posts, t.reddit_comments, now)


def asset_subreddit_counts(spark, data_dir, now=SNAPSHOT_NOW):
    """Hot-feed posts of each mapped asset's own communities, each community counted once."""
    return SE.asset_subreddit_counts(_t(spark, data_dir).reddit_posts, now)


def search_archive_tweets(spark, data_dir, now=SNAPSHOT_NOW):
    """Per asset, the archive tweets its keyword search returns and keeps."""
    return SE.search_archive_tweets(_t(spark, data_dir).archive_tweets, now)


def archive_search_counts(spark, data_dir, now=SNAPSHOT_NOW):
    """Per asset, the number of tweets its archive search yields."""
    return SE.archive_search_counts(_t(spark, data_dir).archive_tweets, now)


def search_recent_tweets(spark, data_dir, now=SNAPSHOT_NOW):
    """Per asset, the recent tweets of the last four hours its keyword search returns."""
    return SE.search_recent_tweets(_t(spark, data_dir).api_tweets, now)


# ── Sentiment ──────────────────────────────────────────────────────────────


def latest_post_scores(spark, data_dir):
    """Each post's latest successful score per model."""
    t = _t(spark, data_dir)
    return S.latest_post_scores(t.post_scores, t.score_runs)


def sentiment_bars(spark, data_dir, now=SNAPSHOT_NOW):
    """Sentiment bars per platform, written as a table."""
    bars = S.sentiment_bars(_scored(_t(spark, data_dir)), now).select(
        *S.SENTIMENT_KEY, "post_count", "weighted_post_count", "sentiment_mean", "sentiment_median",
        "sentiment_std", "sentiment_weighted", "computed_at",
    )
    path = new_location(spark, "sentiment_bars")
    bars.write.parquet(path)
    return spark.read.parquet(path)


def sentiment_bars_approx(spark, data_dir):
    """Sentiment bars with an approximate median and every other column exact."""
    bars = S.sentiment_bars(_scored(_t(spark, data_dir)), None, S.approx_median(1000))
    return bars.select(*S.SENTIMENT_KEY, "post_count", "weighted_post_count", "sentiment_mean",
                       "sentiment_median", "sentiment_std", "sentiment_weighted")


def sentiment_dispersion(spark, data_dir):
    """Per sentiment bar: bullish and bearish shares and the controversy score."""
    bars = S.sentiment_bars(_scored(_t(spark, data_dir)), None)
    return bars.select(*S.SENTIMENT_KEY, "bull_ratio", "bear_ratio", "controversy_score")


def sentiment_all_platforms(spark, data_dir, now=SNAPSHOT_NOW):
    """Sentiment bars per platform plus an 'all'-platform row from all posts."""
    return sentiment_of_all_platforms(_t(spark, data_dir), now).select(
        *S.SENTIMENT_KEY, "post_count", "weighted_post_count", "sentiment_mean", "sentiment_median",
        "sentiment_std", "sentiment_weighted", "computed_at", "bull_ratio", "bear_ratio",
        "controversy_score",
    )


def sentiment_velocity(spark, data_dir, now=SNAPSHOT_NOW):
    """Change of mean sentiment over 1, 3 and 6 bars and its 1-bar acceleration, at exact times."""
    bars = S.with_sentiment_velocity(sentiment_of_all_platforms(_t(spark, data_dir), now))
    return bars.select(*S.SENTIMENT_KEY, "sentiment_velocity_1", "sentiment_velocity_3",
                       "sentiment_velocity_6", "sentiment_accel_1")


def scoring_run_audit(spark, data_dir):
    """Per scoring run: stored attributes with scored and failed rows counted from the scores."""
    t = _t(spark, data_dir)
    return S.scoring_run_audit(t.score_runs, t.post_scores)


def _append_scores(t: Tables, scores: DataFrame, run: DataFrame) -> DataFrame:
    """Append the scores of one run and its record to the stored tables; return the scores read back."""
    for name, rows in (("post_scores", scores), ("score_runs", run)):
        path = new_location(t.spark, f"{name}_part")
        rows.write.parquet(path)
        t.replace(name, [*t.locations(name), path])
    return read_parquet(t.spark, t.locations("post_scores")[-1], "post_scores")


def score_posts(spark, data_dir, now=SNAPSHOT_NOW, run_id=LEXICON_RUN_ID, tables: Tables | None = None):
    """Score posts no lexicon run has scored; append the scores and the run."""
    t = tables or _t(spark, data_dir)
    todo = S.unscored_posts(t.post_store, t.post_scores, t.score_runs, config.LEXICON_MODEL)
    scores = S.score_posts_lexicon(todo, t.valence_words, run_id, now)
    params = {"min_chars": config.MIN_TEXT_CHARS, "normalizer": config.LEXICON_NORMALIZER}
    return _append_scores(t, scores, S.run_record(spark, run_id, config.LEXICON_MODEL, None, now, now, params))


def lexicon_sentiment_panel(spark, data_dir, now=SNAPSHOT_NOW):
    """Score unscored posts with the lexicon, then build the panel from lexicon
    sentiment over the extended score tables."""
    t = _t(spark, data_dir)
    score_posts(spark, data_dir, now, tables=t)
    return research_panel(spark, data_dir, now, model_name=config.LEXICON_MODEL, tables=t)


def score_posts_with_model(spark, data_dir, now=SNAPSHOT_NOW, run_id=MODEL_RUN_ID, model_name="lexicon-softmax",
                           tables: Tables | None = None):
    """Score posts that ``model_name`` has not scored with a batch model (here a small softmax
    over valence sums); append the scores and the run, and return the scores."""
    t = tables or _t(spark, data_dir)
    todo = S.unscored_posts(t.post_store, t.post_scores, t.score_runs, model_name)
    scores = score_with_model(with_valence_sums(todo, t.valence_words), ValenceSoftmaxModel, run_id, now, "valences")
    return _append_scores(t, scores, S.run_record(spark, run_id, model_name, None, now, now, {"min_chars": config.MIN_TEXT_CHARS}))


# ── Statistics ─────────────────────────────────────────────────────────────


def model_panel(t: Tables, now: int, model_name: str = config.DEFAULT_MODEL) -> DataFrame:
    """The research panel of one model, not written."""
    return P.research_panel(t.bar_store, S.with_sentiment_velocity(sentiment_of_all_platforms(t, now)), model_name, now)


def sentiment_return_regression(spark, data_dir, now=SNAPSHOT_NOW):
    """Per asset: least-squares fit of the next return on bar sentiment over the research panel."""
    return ST.sentiment_return_regression(model_panel(_t(spark, data_dir), now))


def sentiment_return_correlation(spark, data_dir, now=SNAPSHOT_NOW):
    """Per asset and horizon, how strongly bar sentiment moves with forward returns."""
    return ST.sentiment_return_correlation(model_panel(_t(spark, data_dir), now))


def quality_log_summary(spark, data_dir):
    """Findings per check and severity in the stored quality log."""
    return R.quality_log_summary(_t(spark, data_dir).quality_log)


def sentiment_granger_test(spark, data_dir, now=SNAPSHOT_NOW, lags=1):
    """Per asset: F test of whether past sentiment improves next-return prediction beyond past
    returns."""
    return ST.sentiment_granger_test(model_panel(_t(spark, data_dir), now), lags)



# ── Whole runs ─────────────────────────────────────────────────────────────


def backfill_run(spark, data_dir, now=SNAPSHOT_NOW, **options):
    """Backfill mode: bars of the lookback window, top-of-day feeds, 30 days of
    archive search, recent tweets; then panel refresh, checks and coverage."""
    return run_ingestion(spark, data_dir, now, RunOptions(mode="backfill", **options))


def incremental_run(spark, data_dir, now=SNAPSHOT_NOW, **options):
    """Incremental mode: bars after each series' cursor, hot feeds, one day of
    archive search, recent tweets; then panel refresh, checks and coverage."""
    return run_ingestion(spark, data_dir, now, RunOptions(mode="incremental", **options))
