"""Small summaries of sentiment that add up to any longer period.

Each 4-hour bar keeps the number and sum of its scores, a quantile sketch of
them and a sketch of its distinct authors. Summaries of bars merge into those
of a day, a week or any other span of whole bars without reading posts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import bar_open

#: Size of the quantile sketch: medians are off by about 0.3% of the ranks.
QUANTILE_SIZE = 1000
#: The author sketch has 2 to this power registers: counts are off by about 0.8%.
AUTHOR_REGISTERS = 14


def bar_summaries(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """One summary per asset, model and 4-hour bar, all platforms together.

    Tagged posts count with their ``latest`` score of each model.
    """
    tagged = posts.where(F.col("asset").isNotNull()).select(
        "platform", "post_id", "asset", "author", bar_open(F.col("post_ts")).alias("ts_open")
    )
    scored = tagged.join(latest.select("platform", "post_id", "model_name", "compound"), ["platform", "post_id"])
    return scored.groupBy("asset", "ts_open", "model_name").agg(
        F.count("*").alias("post_count"),
        F.sum("compound").alias("compound_sum"),
        F.kll_sketch_agg_double("compound", F.lit(QUANTILE_SIZE)).alias("compounds"),
        F.hll_sketch_agg("author", F.lit(AUTHOR_REGISTERS)).alias("authors"),
    )


def period_sentiment(summaries: DataFrame, period: Column) -> DataFrame:
    """Sentiment per asset, model and ``period``, an expression over ``ts_open`` such as its day or week.

    Count and mean are exact. The median is one of the scores, near the middle
    rank; authors of several bars or platforms count once.
    """
    return summaries.groupBy("asset", period, "model_name").agg(
        F.sum("post_count").alias("post_count"),
        (F.sum("compound_sum") / F.sum("post_count")).alias("sentiment_mean"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("compounds"), F.lit(0.5)).alias("sentiment_median"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
    )
