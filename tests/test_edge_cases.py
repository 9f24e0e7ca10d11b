"""Edge cases of parsing, tagging, merging, features and checks, on small
hand-built rows. All rows here are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketpanel.operators import bars as B
from marketpanel.operators import posts as PO
from marketpanel.operators import sentiment as S
from marketpanel.schemas import (
    API_TWEETS, ARCHIVE_TWEETS, BAR_FEED, BARS, REDDIT_POSTS,
)

NOW = 1767225600
H4 = 14400


def bar_row(asset="BTC", exchange="binance", interval="4h", ts=0, o=1.0, h=1.0, lo=1.0, c=1.0, v=1.0):
    return (asset, exchange, interval, ts, ts + H4 - 1, o, h, lo, c, v, c * v, None, 0)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_tag_follows_list_order_and_word_boundaries(spark):
    cases = {
        "$ETH beats btc": "BTC", "#solana": "SOL", "a link here": "LINK", "BTC-USD": "BTC",
        "Bitcoin": None, "wBTC": None, "btc_usd": None, "éBTC": None, "ton and dot": "TON",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.tag for r in df.select("t", PO.tag_asset(F.col("t")).alias("tag")).collect()}
    assert got == cases


def _submission(id_, title, selftext="", created=1767000000.5, sub="CryptoCurrency", rank=1, seq=1, score=1):
    return (id_, title, selftext, created, "someone", score, 0, sub, rank, NOW, seq)


def test_submission_length_is_counted_after_stripping(spark):
    nineteen = "a" * 19
    twenty = "b" * 20
    rows = [_submission("s1", "\n\t" + nineteen + "　"), _submission("s2", "\t" + twenty + "\n", seq=2)]
    got = PO.normalize_submissions(spark.createDataFrame(rows, REDDIT_POSTS), NOW).collect()
    assert [r.post_id for r in got] == ["s2"]
    assert got[0].text_body == twenty


def test_tag_sees_text_past_the_cut(spark):
    body = "x " * 2100 + "only $DOGE here"
    rows = [_submission("s1", "title words here", body)]
    got = PO.normalize_submissions(spark.createDataFrame(rows, REDDIT_POSTS), NOW).collect()[0]
    assert got.asset == "DOGE"
    assert len(got.text_body) == 4000 and "DOGE" not in got.text_body


def test_short_tweet_dropped_from_archive_kept_from_api(spark):
    archive = spark.createDataFrame(
        [(1, "short", None, ("u",), None, 1, 0, 0, "en", False, "BTC", NOW, 1)], ARCHIVE_TWEETS
    ).withColumn("date", F.timestamp_seconds(F.lit(NOW - 60)))
    api = spark.createDataFrame(
        [(2, "short", 7, None, (1, None, 3), "en", False, "BTC", NOW, 1)], API_TWEETS
    ).withColumn("created_at", F.timestamp_seconds(F.lit(NOW - 60)))
    assert PO.normalize_archive_tweets(archive, NOW).count() == 0
    row = PO.normalize_api_tweets(api, NOW).collect()[0]
    assert (row.text_body, row.upvotes, row.comments, row.shares) == ("short", 1, 0, 3)


def test_bar_parsing_of_milliseconds(spark):
    feed = spark.createDataFrame(
        [("BTC", "binance", "4h", [1700006400999.0, 9.0, 11.0, 8.0, 10.0, 2.0], 1, 5)], BAR_FEED)
    r = B.normalize_bars(feed, NOW).collect()[0]
    assert (r.ts_open, r.ts_close, r.volume_usd) == (1700006400, 1700020799, 20.0)


def test_bad_bar_records_are_quarantined_with_a_reason(spark):
    feed = spark.createDataFrame(
        [("BTC", "binance", "4h", None, 1, 5),
         ("BTC", "binance", "4h", [1.0, 2.0], 2, 5),
         ("BTC", "binance", "4h", [1.0, 2.0, 3.0, 4.0, 5.0, None], 3, 5),
         ("BTC", "binance", "2h", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], 4, 5),
         ("BTC", "binance", "4h", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], 5, 5)], BAR_FEED)
    reasons = {r.arrival_seq: r.reason for r in B.quarantined_bars(feed).collect()}
    assert reasons == {1: "bar_missing", 2: "bar_too_short", 3: "bar_value_missing", 4: "unknown_interval"}
    assert [r.arrival_seq for r in B.normalize_bars(feed, NOW).collect()] == [5]


def test_incremental_selection(spark):
    store = bars_df(spark, [bar_row(ts=NOW - 10 * H4)])
    day = 86400
    feed = spark.createDataFrame(
        [("BTC", "binance", "4h", [(NOW - 10 * H4) * 1000.0, 1.0, 1.0, 1.0, 1.0, 1.0], 1, 5),
         ("ETH", "binance", "4h", [(NOW - 29 * day) * 1000.0, 1.0, 1.0, 1.0, 1.0, 1.0], 2, 5),
         ("ETH", "binance", "4h", [(NOW - 31 * day) * 1000.0, 1.0, 1.0, 1.0, 1.0, 1.0], 3, 5)], BAR_FEED)
    got = B.incremental_bars(B.normalize_bars(feed, NOW), store, NOW).collect()
    assert [r.arrival_seq for r in got] == [2]
    overlap = B.incremental_bars(B.normalize_bars(feed, NOW), store, NOW, overlap_bars=1).collect()
    assert sorted(r.arrival_seq for r in overlap) == [1, 2]


def test_momentum_counts_rows_and_returns_count_time(spark):
    store = bars_df(spark, [bar_row(ts=0, c=100.0), bar_row(ts=2 * H4, c=110.0)])
    mom = {r.ts_open: r.price_momentum_1 for r in B.price_momentum(store).collect()}
    assert math.isclose(mom[2 * H4], math.log(1.1))
    ret = {r.ts_open: r.ret_1bar for r in B.forward_returns(store, NOW).collect()}
    assert ret[0] is None


def _scored(spark, compounds, platform="reddit"):
    return spark.createDataFrame(
        [("BTC", 0, platform, "m", c, 1.0, 1.0) for c in compounds],
        "asset string, ts_open long, platform string, model_name string, compound double, "
        "engagement_weight double, upvote_weight double",
    )


def test_controversy_peaks_when_bulls_equal_bears(spark):
    r = S.sentiment_bars(_scored(spark, [0.5, 0.2, -0.3, -0.9]), NOW).collect()[0]
    assert r.controversy_score == 1.0 and math.isclose(r.sentiment_median, -0.05)


def test_all_platform_row_aggregates_posts(spark):
    scored = _scored(spark, [0.1, 0.3]).unionByName(_scored(spark, [0.8], platform="twitter"))
    rows = {r.platform: r for r in S.sentiment_all_platforms(scored, NOW).collect()}
    assert rows["all"].post_count == 3 and math.isclose(rows["all"].sentiment_mean, 0.4)


def test_lexicon_scores(spark):
    posts = spark.createDataFrame(
        [("reddit", "p1", "GOOD good bad meh"), ("reddit", "p2", " \t ")],
        "platform string, post_id string, text_body string",
    )
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -1.0)], "word string, valence double")
    rows = {r.post_id: r for r in S.score_posts_lexicon(posts, lexicon, "run", NOW).collect()}
    p1 = rows["p1"]
    assert (p1.score_positive, p1.score_negative, p1.score_neutral) == (0.5, 0.25, 0.25)
    assert math.isclose(p1.compound, 3.0 / math.sqrt(9.0 + 15.0))
    assert rows["p2"].compound is None and rows["p2"].score_positive is None


def test_conform_rows_fills_defaults_and_names_violations(spark):
    from marketpanel.operators.constraints import conform_rows, split_conformed

    posts = spark.createDataFrame(
        [("p1", "reddit", 1, "text", 5), ("p1", "reddit", 2, "again", 5), ("p2", "reddit", None, "x", 5),
         ("p3", "twitter", 3, "ok", 5)],
        "post_id string, platform string, post_ts long, text_body string, ingested_at long",
    )
    rows = {(r.post_id, r.post_ts): r for r in conform_rows(posts, "post_store").collect()}
    assert rows[("p1", 1)].violation == "duplicate_key" and rows[("p2", None)].violation == "not_null"
    ok = rows[("p3", 3)]
    assert ok.violation is None and (ok.upvotes, ok.comments, ok.shares, ok.is_original) == (0, 0, 0, True)
    valid, rejected = split_conformed(conform_rows(posts, "post_store"))
    assert valid.count() == 1 and rejected.count() == 3
