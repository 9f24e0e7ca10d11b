"""Posts with the price known when they were written and the returns that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import BAR_SECONDS, DAY_SECONDS
from marketpanel.operators.bars import panel_series, with_forward_returns

RETURNS = ["ret_1bar", "ret_3bar", "ret_6bar", "ret_12bar"]


def _day(time) -> F.Column:
    return F.floor(time / DAY_SECONDS)


def prices_by_day(bars: DataFrame, days: DataFrame) -> DataFrame:
    """For each asset and day of ``days``, the ``bars`` that may be the last closed one at some time of it.

    These are the bars that close on the day and the last one closed before it,
    however long ago: the day's start takes part in the order of the bars and
    carries that one forward. They come as an array in order of closing.
    """
    value = F.struct((F.col("ts_open") + BAR_SECONDS).alias("closed"), "ts_open", "close", *RETURNS)
    closing = bars.select("asset", value.alias("bar")).select("asset", F.col("bar.closed").alias("at"), "bar")
    starts = days.select("asset", (F.col("day") * DAY_SECONDS).alias("at"), F.lit(None).cast(closing.schema["bar"].dataType).alias("bar"))
    # A bar that closes just at the start of the day belongs to the day itself.
    order = Window.partitionBy("asset").orderBy("at", F.col("bar").isNull().desc())
    carried = closing.unionByName(starts).withColumn("last", F.last("bar", ignorenulls=True).over(order))
    return (
        carried.where(F.col("last").isNotNull())
        .groupBy("asset", _day(F.col("at")).alias("day"))
        .agg(F.sort_array(F.collect_list("last")).alias("bars"))
    )


def post_event_study(posts: DataFrame, store: DataFrame, now: int) -> DataFrame:
    """Per tagged post: the panel-series bar last closed when it was written, its close and forward returns.

    Posts and bars meet by asset and day, each day with its own few bars, so a
    busy asset is spread over its days. A post before its asset's first closed
    bar keeps its row, with nulls.
    """
    tagged = posts.where(F.col("asset").isNotNull()).select(
        "platform", "post_id", "asset", "post_ts", _day(F.col("post_ts")).alias("day")
    )
    bars = with_forward_returns(panel_series(store), now)
    by_day = prices_by_day(bars, tagged.select("asset", "day").distinct())
    closed = F.filter("bars", lambda b: b["closed"] <= F.col("post_ts"))
    found = tagged.join(by_day, ["asset", "day"], "left").withColumn("bar", F.try_element_at(closed, F.lit(-1)))
    return found.select(
        "platform", "post_id", "asset", "post_ts", F.col("bar.ts_open").alias("bar_ts_open"), F.col("bar.close").alias("price"),
        *(F.col(f"bar.{r}").alias(r) for r in RETURNS),
    )
