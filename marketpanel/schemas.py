"""Explicit schemas of the stored tables and of the landed source records.

Every reader applies one of these, so no job depends on schema inference and a
drifting source fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ── Stored tables ──────────────────────────────────────────────────────────

BARS = _struct(
    ("asset", S), ("exchange", S), ("interval", S), ("ts_open", L), ("ts_close", L),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
    ("volume_usd", D), ("trade_count", L), ("ingested_at", L),
)
BAR_KEY = ["asset", "exchange", "interval", "ts_open"]
SERIES_KEY = ["asset", "exchange", "interval"]

POSTS = _struct(
    ("post_id", S), ("platform", S), ("asset", S), ("source", S), ("post_ts", L),
    ("text_body", S), ("author", S), ("upvotes", L), ("comments", L), ("shares", L),
    ("is_original", B), ("ingested_at", L),
)
POST_KEY = ["platform", "post_id"]

SCORE_RUNS = _struct(
    ("run_id", S), ("model_name", S), ("model_version", S), ("started_at", L),
    ("completed_at", L), ("posts_scored", L), ("errors", L), ("params_json", S),
)

POST_SCORES = _struct(
    ("platform", S), ("post_id", S), ("run_id", S), ("score_positive", D),
    ("score_negative", D), ("score_neutral", D), ("compound", D), ("scored_at", L),
)

SENTIMENT_BARS = _struct(
    ("asset", S), ("ts_open", L), ("platform", S), ("model_name", S), ("post_count", L),
    ("weighted_post_count", D), ("sentiment_mean", D), ("sentiment_median", D), ("sentiment_std", D),
    ("sentiment_weighted", D), ("sentiment_velocity_1", D), ("sentiment_velocity_3", D),
    ("sentiment_velocity_6", D), ("sentiment_accel_1", D), ("bull_ratio", D), ("bear_ratio", D),
    ("controversy_score", D), ("computed_at", L),
)
SENTIMENT_BAR_COLUMNS = SENTIMENT_BARS.fieldNames()[:10]

PANEL = _struct(
    ("asset", S), ("ts_open", L),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("volume_usd", D),
    ("ret_1bar", D), ("ret_3bar", D), ("ret_6bar", D), ("ret_12bar", D),
    ("log_volume", D), ("price_momentum_1", D), ("price_momentum_6", D),
    ("realized_vol_6", D), ("bar_range", D),
    ("post_count", L), ("sentiment_mean", D), ("sentiment_weighted", D),
    ("sentiment_velocity_1", D), ("sentiment_velocity_3", D), ("sentiment_velocity_6", D),
    ("sentiment_accel_1", D), ("bull_ratio", D), ("bear_ratio", D), ("controversy_score", D),
    ("has_price", B), ("has_sentiment", B), ("sentiment_quality", S), ("updated_at", L),
)
PANEL_KEY = ["asset", "ts_open"]
PANEL_COLUMNS = PANEL.fieldNames()

QUALITY_LOG = _struct(
    ("asset", S), ("ts_open", L), ("check_name", S), ("severity", S), ("detail", S),
    ("logged_at", L),
)
QUALITY_KEY = ["asset", "ts_open", "check_name"]
FINDING_COLUMNS = ["asset", "ts_open", "check_name", "severity", "detail"]

VALENCE_WORDS = _struct(("word", S), ("valence", D))

# ── Landed source records ──────────────────────────────────────────────────

BAR_FEED = _struct(
    ("asset", S), ("exchange", S), ("interval", S), ("bar", T.ArrayType(D, True)),
    ("arrival_seq", L), ("fetched_at", L),
)

REDDIT_POSTS = _struct(
    ("id", S), ("title", S), ("selftext", S), ("created_utc", D), ("author", S),
    ("score", L), ("num_comments", L), ("subreddit", S), ("hot_rank", L),
    ("fetched_at", L), ("arrival_seq", L),
)

REDDIT_COMMENTS = _struct(
    ("id", S), ("body", S), ("created_utc", D), ("author", S), ("score", L),
    ("subreddit", S), ("submission_id", S), ("is_top_level", B), ("comment_rank", L),
    ("fetched_at", L), ("arrival_seq", L),
)

ARCHIVE_TWEETS = _struct(
    ("id", L), ("rawContent", S), ("content", S),
    ("user", _struct(("username", S))),
    ("date", T.TimestampType()), ("likeCount", L), ("replyCount", L), ("retweetCount", L),
    ("lang", S), ("is_retweet", B), ("search_asset", S), ("fetched_at", L), ("arrival_seq", L),
)

API_TWEETS = _struct(
    ("id", L), ("text", S), ("author_id", L), ("created_at", T.TimestampType()),
    ("public_metrics", _struct(("like_count", L), ("reply_count", L), ("retweet_count", L))),
    ("lang", S), ("is_retweet", B), ("search_asset", S), ("fetched_at", L), ("arrival_seq", L),
)

LEARNED_VALENCES = _struct(("word", S), ("posts", L), ("valence", D))

# Table name -> schema, for every table that is read or written.
TABLES: dict[str, T.StructType] = {
    "bar_store": BARS,
    "post_store": POSTS,
    "score_runs": SCORE_RUNS,
    "post_scores": POST_SCORES,
    "sentiment_bars": SENTIMENT_BARS,
    "panel_state": PANEL,
    "quality_log": QUALITY_LOG,
    "valence_words": VALENCE_WORDS,
    "learned_valences": LEARNED_VALENCES,
    "bar_feed": BAR_FEED,
    "reddit_posts": REDDIT_POSTS,
    "reddit_comments": REDDIT_COMMENTS,
    "archive_tweets": ARCHIVE_TWEETS,
    "api_tweets": API_TWEETS,
}
