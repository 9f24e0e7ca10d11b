"""Research jobs where SQL over the test tables doesn't show the point: what was
known when, holes of any length, posts in any order, stored summaries, and runs
that stop."""

from __future__ import annotations

import datetime
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from marketpanel import jobs, research
from marketpanel.functions import utc_date
from marketpanel.operators.bursts import BURST_COLUMNS, post_bursts
from marketpanel.operators.gaps import missing_ranges
from marketpanel.operators.sentiment import latest_post_scores
from marketpanel.operators.signal import walk_forward_forecast
from marketpanel.operators.summaries import bar_summaries, period_sentiment
from marketpanel.plans.ledger import RunLedger
from marketpanel.schemas import BARS, POSTS
from marketpanel.sources import Tables
from marketpanel.streaming.bursts import stream_bursts

H4 = 14400


def bars(spark, opens, interval="4h"):
    rows = [("BTC", "binance", interval, t, t + 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, 0) for t in opens]
    return spark.createDataFrame(rows, BARS)


def test_a_hole_of_a_million_bars_is_one_row(spark):
    now = 60 * 2_000_000
    found = missing_ranges(bars(spark, [0, 60, 60 * 1_000_061], "1m"), now).orderBy("first_missing").collect()
    assert [(r.first_missing, r.last_missing, r.missing_bars) for r in found] == [
        (120, 60 * 1_000_060, 1_000_059), (60 * 1_000_062, 60 * 1_999_999, 999_938),
    ]
    assert missing_ranges(bars(spark, [0, 60], "2h"), now).count() == 0
    assert missing_ranges(bars(spark, [now - 119], "1m"), now).count() == 0


def test_later_bars_leave_earlier_forecasts_alone(spark):
    panel = jobs.model_panel(Tables(spark, data_dir("sf0.01")), jobs.SNAPSHOT_NOW).select("asset", "ts_open", "sentiment_mean", "ret_1bar")
    cut = panel.where("sentiment_mean IS NOT NULL").approxQuantile("ts_open", [0.6], 0.01)[0]
    changed = panel.withColumns({
        "ret_1bar": F.when(F.col("ts_open") >= cut, F.lit(0.5)).otherwise(F.col("ret_1bar")),
        "sentiment_mean": F.when(F.col("ts_open") > cut, -F.col("sentiment_mean")).otherwise(F.col("sentiment_mean")),
    })
    columns = ["asset", "ts_open", "train_rows", "baseline", "forecast"]
    before, after = (walk_forward_forecast(p).where(F.col("ts_open") <= cut).select(*columns).collect() for p in (panel, changed))
    assert before
    assert_same_rows(after, columns, columns, [tuple(r) for r in before])


def made_up_posts(seed: int) -> list[tuple]:
    """Posts of two assets with long bursts, gaps of exactly four hours, ties and null authors."""
    dice = random.Random(seed)
    rows, at = [], {"BTC": -50_000, "ETH": 0, None: 0}
    for i in range(400):
        asset = dice.choice(["BTC", "BTC", "ETH", None])
        at[asset] += dice.choice([0, 1, 5000, H4 - 1, H4, H4 + 1, 90_000])
        author = dice.choice(["a", "b", "A", "", None])
        rows.append((str(i), "reddit", asset, "s", at[asset], "text", author, dice.choice([None, -3, 5]), 0, 0, True, 0))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_bursts_equal_those_of_the_whole_table(spark, scratch, seed):
    rows = made_up_posts(seed)
    whole = post_bursts(spark.createDataFrame(rows, POSTS)).collect()
    random.Random(seed).shuffle(rows)
    landed, root = f"{scratch}/landed", f"{scratch}/run"
    for part in range(3):
        spark.createDataFrame(rows[part::3], POSTS).repartition(2).write.mode("append").parquet(landed)
        # Each call stands for a restart from the same checkpoint.
        found = stream_bursts(spark, landed, root, max_files_per_trigger=1)
    assert_same_rows(found.collect(), BURST_COLUMNS, BURST_COLUMNS, [tuple(r) for r in whole])


def test_summaries_of_bars_answer_any_period(spark, scratch):
    t = Tables(spark, data_dir("sf0.1"))
    latest = latest_post_scores(t.post_scores, t.score_runs)
    bar_summaries(t.post_store, latest).write.parquet(f"{scratch}/summaries")
    stored = spark.read.parquet(f"{scratch}/summaries")
    posts = t.post_store.where("asset IS NOT NULL").join(latest.select("platform", "post_id", "model_name", "compound"), ["platform", "post_id"])
    for period in (lambda ts: utc_date(ts), lambda ts: F.floor(ts / (7 * 86400))):
        exact = {
            (r.asset, r.period, r.model_name): r
            for r in posts.groupBy("asset", period(F.col("post_ts")).alias("period"), "model_name")
            .agg(F.sort_array(F.collect_list("compound")).alias("scores"), F.countDistinct("author").alias("authors")).collect()
        }
        found = period_sentiment(stored, period(F.col("ts_open")).alias("period")).collect()
        assert len(found) == len(exact)
        for r in found:
            scores, authors = exact[r.asset, r.period, r.model_name].scores, exact[r.asset, r.period, r.model_name].authors
            n, middle, near = len(scores), (len(scores) - 1) / 2, math.ceil(0.01 * len(scores))
            assert r.post_count == n and math.isclose(r.sentiment_mean, sum(scores) / n, abs_tol=1e-9)
            places = [i for i, s in enumerate(scores) if s == r.sentiment_median]
            assert places and min(abs(i - middle) for i in places) <= near
            assert abs(r.authors - authors) <= math.ceil(0.05 * authors)


def test_daily_summary_has_one_row_per_day(spark):
    found = research.daily_sentiment_summary(spark, data_dir("odd")).collect()
    assert found and len({(r.asset, r.day, r.model_name) for r in found}) == len(found)
    assert all(isinstance(r.day, datetime.date) for r in found)


def test_a_stopped_run_ends_in_the_same_panel(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    whole = research.full_research_run(spark, folder)
    stages = ["bars", "submissions", "comments", "archive_tweets", "recent_tweets", "scores", "sentiment_bars", "panel"]
    done: list[str] = []
    run = RunLedger.run

    def stopping(self, stage, tables, work):
        """Every stage fails once, after it wrote its tables but before it is recorded."""
        def fails():
            work()
            if stage not in done:
                done.append(stage)
                raise InterruptedError(stage)

        run(self, stage, tables, fails if stage in stages else work)

    monkeypatch.setattr(RunLedger, "run", stopping)
    ledger = RunLedger(spark, os.path.join(scratch, "run"))
    for _ in stages:
        assert ledger.published(folder) is None
        with pytest.raises(InterruptedError):
            research.full_research_run(spark, folder, run_dir=ledger.path)
    resumed = research.full_research_run(spark, folder, run_dir=ledger.path)
    assert done == stages
    assert_same_rows(resumed.collect(), whole.columns, whole.columns, [tuple(r) for r in whole.collect()])
    tables = ledger.published(folder)
    assert tables.panel_state.count() == resumed.count()
    assert tables.post_store.groupBy("platform", "post_id").count().where("count > 1").count() == 0
    assert tables.score_runs.where("run_id = 'model-run'").count() == 1
    scored = tables.post_scores.where("run_id = 'model-run'")
    assert scored.count() == scored.select("platform", "post_id").distinct().count() > 0
