"""Views and coverage reports over the stored tables and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import utc_date
from marketpanel.operators.bars import panel_series


def clean_panel(panel: DataFrame) -> DataFrame:
    """Panel rows with price, with sentiment and of 'high' sentiment quality."""
    return panel.filter(
        (F.col("has_price") == F.lit(True))
        & (F.col("has_sentiment") == F.lit(True))
        & (F.col("sentiment_quality") == F.lit("high"))
    )


def coverage_summary(panel: DataFrame) -> DataFrame:
    """Per asset: bars in the panel, with price, with sentiment and with both,
    mean posts per bar (1 decimal, halves away from zero) and the first and
    last bar. The mean is rounded in exact decimal arithmetic."""
    def flag_sum(c):
        return F.sum(c.cast("long"))

    mean_posts = F.round(
        F.try_divide(F.sum("post_count").cast("decimal(38,0)"), F.count("post_count")), 1
    ).cast("double")
    return (
        panel.groupBy("asset")
        .agg(
            F.count(F.lit(1)).alias("total_bars"),
            flag_sum(F.col("has_price")).alias("bars_with_price"),
            flag_sum(F.col("has_sentiment")).alias("bars_with_sentiment"),
            flag_sum(F.col("has_price") & F.col("has_sentiment")).alias("bars_complete"),
            mean_posts.alias("avg_posts_per_bar"),
            F.min("ts_open").alias("earliest_bar"),
            F.max("ts_open").alias("latest_bar"),
        )
        .orderBy("asset")
    )


def source_coverage_bars(store: DataFrame) -> DataFrame:
    """Per asset: panel-series bars and the UTC dates of the first and last."""
    return (
        panel_series(store)
        .groupBy("asset")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            utc_date(F.min("ts_open")).alias("earliest"),
            utc_date(F.max("ts_open")).alias("latest"),
        )
        .orderBy("asset")
    )


def source_coverage_posts(posts: DataFrame) -> DataFrame:
    """Per asset and platform: tagged posts and the UTC dates of the first and last."""
    return (
        posts.filter(F.col("asset").isNotNull())
        .groupBy("asset", "platform")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            utc_date(F.min("post_ts")).alias("earliest"),
            utc_date(F.max("post_ts")).alias("latest"),
        )
        .orderBy("asset", "platform")
    )


def quality_log_summary(log: DataFrame) -> DataFrame:
    """Per check and severity: findings in the log, assets affected and the
    first and last bar flagged."""
    return (
        log.groupBy("check_name", "severity")
        .agg(
            F.count(F.lit(1)).alias("findings"),
            F.countDistinct("asset").alias("assets"),
            F.min("ts_open").alias("first_bar"),
            F.max("ts_open").alias("last_bar"),
        )
        .orderBy("check_name", "severity")
    )
