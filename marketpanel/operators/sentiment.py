"""Post sentiment: scoring, latest scores and 4-hour sentiment bars.

Scores reach the bars through one rule: a post's score for a model is its
latest successful score from a run of that model. Bars aggregate per asset,
4-hour bar, platform and model with map-side partial aggregation; each post
also counts under platform 'all' for the all-platform rows. The exact median
is computed by ranks over a range partitioning, so a busy bar is split across
tasks instead of gathered into one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import (
    BAR_SECONDS, BEAR_THRESHOLD, BULL_THRESHOLD, LEXICON_MODEL, LEXICON_NORMALIZER,
    MIN_TEXT_CHARS,
)
from marketpanel.functions import bar_open, first_per_key, tokens
from marketpanel.functions.median import group_median
from marketpanel.schemas import SCORE_RUNS

SENTIMENT_KEY = ["asset", "ts_open", "platform", "model_name"]


def latest_post_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (platform, post_id, model): the successful score with the largest
    ``scored_at``, ties to the larger ``run_id``. Scores of unknown runs are
    ignored; the runs table is small and joins by broadcast.

    Scores are hash-partitioned on the post key (platform, post_id) only: that
    satisfies the per-model window and the later join to the posts, so the
    score table is shuffled once. A post key holds at most one row per run.
    """
    scored = scores.filter(F.col("compound").isNotNull()).join(
        runs.select("run_id", "model_name"), "run_id", "inner"
    ).repartition("platform", "post_id")
    latest = first_per_key(
        scored, ["platform", "post_id", "model_name"], [F.col("scored_at").desc(), F.col("run_id").desc()]
    )
    return latest.select("platform", "post_id", "model_name", "run_id", "compound", "scored_at")


def post_weights(posts: DataFrame) -> DataFrame:
    """Tagged stored posts with the 4-hour bar they fall in and their two
    weights: engagement ``1 + ln(1 + u + comments + shares)`` and upvotes
    ``u + 1``, where ``u = max(upvotes, 0)`` and NULL counts are 0."""
    u = F.greatest(F.coalesce(F.col("upvotes"), F.lit(0)), F.lit(0))
    engagement = u + F.coalesce(F.col("comments"), F.lit(0)) + F.coalesce(F.col("shares"), F.lit(0))
    return posts.filter(F.col("asset").isNotNull()).select(
        "platform", "post_id", "asset",
        bar_open(F.col("post_ts")).alias("ts_open"),
        (F.lit(1.0) + F.ln(F.lit(1.0) + engagement)).alias("engagement_weight"),
        (u + 1).cast("double").alias("upvote_weight"),
    )


def scored_posts(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """Tagged stored posts joined to their latest score per model, with the
    4-hour bar they fall in and their two weights."""
    return (
        post_weights(posts)
        .join(latest.select("platform", "post_id", "model_name", "compound"), ["platform", "post_id"], "inner")
        .select("asset", "ts_open", "platform", "model_name", "compound", "engagement_weight", "upvote_weight")
    )


def _bar_aggregates(median: Column | None) -> list[Column]:
    c = F.col("compound")
    aggs = [
        F.count(F.lit(1)).alias("post_count"),
        F.sum("engagement_weight").alias("weighted_post_count"),
        F.avg(c).alias("sentiment_mean"),
        F.stddev_samp(c).alias("sentiment_std"),
        F.try_divide(F.sum(c * F.col("upvote_weight")), F.sum("upvote_weight")).alias("sentiment_weighted"),
        F.avg((c >= BULL_THRESHOLD).cast("double")).alias("bull_ratio"),
        F.avg((c <= BEAR_THRESHOLD).cast("double")).alias("bear_ratio"),
    ]
    if median is not None:
        aggs.insert(3, median.alias("sentiment_median"))
    return aggs


def _finish(bars: DataFrame, now: int | None) -> DataFrame:
    out = bars.withColumn("controversy_score", F.col("bull_ratio") * F.col("bear_ratio") * 4)
    if now is not None:
        out = out.withColumn("computed_at", F.lit(now).cast("long"))
    return out


def approx_median(accuracy: int = 10000) -> Column:
    """A group value within ``1/accuracy`` of the middle rank (bounded memory)."""
    return F.percentile_approx("compound", 0.5, accuracy)


def _aggregate(scored: DataFrame, median: Column | None) -> DataFrame:
    """Bar aggregates per sentiment key. Without ``median`` the exact median
    comes from :func:`group_median`, which never gathers a bar's posts into
    one task; the other columns are partial aggregates."""
    bars = scored.groupBy(*SENTIMENT_KEY).agg(*_bar_aggregates(median))
    if median is None:
        exact = group_median(scored, SENTIMENT_KEY, "compound", "sentiment_median")
        bars = bars.join(exact, SENTIMENT_KEY, "left")
    return bars


def sentiment_bars(scored: DataFrame, now: int | None, median: Column | None = None) -> DataFrame:
    """Per asset, 4-hour bar, platform and model: post count, engagement-weighted
    count, mean, median, sample std, upvote-weighted mean and the bull and bear
    shares with their controversy score. ``median`` may be an approximate
    aggregate such as :func:`approx_median`; by default it is exact."""
    return _finish(_aggregate(scored, median), now)


def sentiment_all_platforms(scored: DataFrame, now: int | None, median: Column | None = None) -> DataFrame:
    """Per-platform bars plus a platform 'all' row per asset, bar and model,
    aggregated from the posts themselves, never from the platform rows: each
    post also counts under platform 'all'."""
    both = scored.withColumn("platform", F.explode(F.array("platform", F.lit("all"))))
    return _finish(_aggregate(both, median), now)


def with_sentiment_velocity(bars: DataFrame) -> DataFrame:
    """Add S(t) - S(t - k bars) for k = 1, 3, 6 and the 1-bar change of the
    1-bar velocity, where S is ``sentiment_mean`` in the same asset, platform
    and model. Offsets are exact times (range frames of width zero), so a
    missing bar gives NULL instead of reaching further back."""
    w = Window.partitionBy("asset", "platform", "model_name").orderBy("ts_open")
    s = F.col("sentiment_mean")

    def back(k: int) -> Column:
        return F.max(s).over(w.rangeBetween(-k * BAR_SECONDS, -k * BAR_SECONDS))

    s1, s2 = back(1), back(2)
    return bars.withColumns({
        "sentiment_velocity_1": s - s1,
        "sentiment_velocity_3": s - back(3),
        "sentiment_velocity_6": s - back(6),
        "sentiment_accel_1": (s - s1) - (s1 - s2),
    })


# ── Scoring ────────────────────────────────────────────────────────────────


def lexicon_runs(runs: DataFrame, model_name: str = LEXICON_MODEL) -> DataFrame:
    return runs.filter(F.col("model_name") == model_name).select("run_id")


def unscored_posts(posts: DataFrame, scores: DataFrame, runs: DataFrame, model_name: str,
                   min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Stored posts long enough to score that no run of ``model_name`` scored."""
    done = scores.join(lexicon_runs(runs, model_name), "run_id", "left_semi").select("platform", "post_id")
    return posts.filter(F.length("text_body") >= min_chars).join(done, ["platform", "post_id"], "left_anti")


def score_posts_lexicon(
    posts: DataFrame, lexicon: DataFrame, run_id: str, now: int,
    normalizer: float = LEXICON_NORMALIZER,
) -> DataFrame:
    """Lexicon scores per post: token shares with positive, negative and no
    valence, and ``compound = s / sqrt(s^2 + normalizer)`` for valence sum s.

    Tokens are the lower-cased text split on white space. Token rows join the
    word list (a broadcast while its measured size is under the session's
    broadcast threshold, a shuffle join beyond it) and aggregate back per post;
    a post's tokens come from one input row, so partial aggregation leaves one
    row per post before the shuffle. A post with no tokens gets NULL scores.
    """
    toks = posts.select(
        "platform", "post_id", F.explode_outer(tokens(F.lower(F.col("text_body")))).alias("word")
    )
    matched = toks.join(lexicon.select("word", "valence"), "word", "left")
    v = F.col("valence")
    agg = matched.groupBy("platform", "post_id").agg(
        F.count("word").alias("n"),
        F.count(F.when(v > 0, 1)).alias("pos"),
        F.count(F.when(v < 0, 1)).alias("neg"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("s"),
    )
    n = F.col("n").cast("double")
    has = F.col("n") > 0
    return agg.select(
        "platform", "post_id", F.lit(run_id).alias("run_id"),
        F.when(has, F.col("pos") / n).alias("score_positive"),
        F.when(has, F.col("neg") / n).alias("score_negative"),
        F.when(has, (F.col("n") - F.col("pos") - F.col("neg")) / n).alias("score_neutral"),
        F.when(has, F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(normalizer))).alias("compound"),
        F.lit(now).cast("long").alias("scored_at"),
    )


def run_record(spark, run_id: str, model_name: str, model_version: str | None, started_at: int,
               completed_at: int | None, params: dict) -> DataFrame:
    """One scoring-run row; counts are derived from the scores when audited."""
    return spark.createDataFrame(
        [(run_id, model_name, model_version, started_at, completed_at, None, None,
          json.dumps(params, sort_keys=True))],
        SCORE_RUNS,
    )


def scoring_run_audit(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run: stored attributes with scored posts and failed scores counted
    from the score table (rows of unknown runs are ignored)."""
    counts = scores.groupBy("run_id").agg(
        F.count("compound").alias("posts_scored"),
        F.count(F.when(F.col("compound").isNull(), 1)).alias("errors"),
    )
    return runs.drop("posts_scored", "errors").join(counts, "run_id", "left").select(
        "run_id", "model_name", "model_version", "started_at", "completed_at",
        F.coalesce("posts_scored", F.lit(0)).cast("long").alias("posts_scored"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        "params_json",
    )
