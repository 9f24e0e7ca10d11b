"""What the sentiment signal would have been worth: forecasts and a backtest
that use only what was known at each bar.

Both start from the research panel, which has one row per asset and bar, so
their windows are bounded by the time span and not by the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import BAR_SECONDS

#: Sentiments closer than this count as equal when weights are formed.
LEAST_SPREAD = 1e-9


def walk_forward_forecast(panel: DataFrame, min_train: int = 10) -> DataFrame:
    """Each bar's next return, forecast from its mean sentiment by a line fitted to earlier bars.

    The fit at a bar takes the same asset's earlier rows with both values: their
    returns are known when the bar closes. Its moments are aggregates over a
    range that grows with time and ends one bar earlier, so each row is added
    once. ``baseline`` is the mean of the returns fitted. Rows with fewer than
    ``min_train`` rows to fit, or with constant sentiment in them, are left out.
    """
    rows = panel.where(F.col("sentiment_mean").isNotNull())
    known = F.col("ret_1bar").isNotNull()
    x, y = F.when(known, F.col("sentiment_mean")), F.col("ret_1bar")
    before = Window.partitionBy("asset").orderBy("ts_open").rangeBetween(Window.unboundedPreceding, -BAR_SECONDS)
    fitted = rows.select(
        "asset", "ts_open", "sentiment_mean", "ret_1bar",
        F.count(y).over(before).alias("train_rows"),
        F.avg(x).over(before).alias("mean_x"),
        F.avg(y).over(before).alias("baseline"),
        F.var_pop(x).over(before).alias("var_x"),
        F.covar_pop(x, y).over(before).alias("covar"),
        (F.min(x).over(before) < F.max(x).over(before)).alias("varies"),
    )
    usable = fitted.where((F.col("train_rows") >= min_train) & F.col("varies") & (F.col("var_x") > 0))
    slope = F.col("covar") / F.col("var_x")
    forecast = F.col("baseline") + slope * (F.col("sentiment_mean") - F.col("mean_x"))
    return usable.select("asset", "ts_open", "train_rows", "baseline", forecast.alias("forecast"), "ret_1bar")


def sentiment_backtest(panel: DataFrame) -> DataFrame:
    """What a portfolio that buys the best-liked assets and sells the least-liked earns, bar by bar.

    An asset's weight is its distance from the bar's mean sentiment, scaled so
    that the sizes of all weights add up to 1. Bars on which all assets are
    liked alike are left out. ``cumulative_return`` adds up the bars so far.
    """
    rows = panel.where(F.col("sentiment_mean").isNotNull() & F.col("ret_1bar").isNotNull())
    bar = Window.partitionBy("ts_open")
    distance = F.col("sentiment_mean") - F.avg("sentiment_mean").over(bar)
    gains = rows.select("ts_open", "sentiment_mean", distance.alias("d"), (F.exp("ret_1bar") - 1).alias("gain"))
    bars = (
        gains.groupBy("ts_open")
        .agg(
            F.count("*").alias("assets"),
            F.try_divide(F.sum(F.col("d") * F.col("gain")), F.sum(F.abs("d"))).alias("portfolio_return"),
            F.avg("gain").alias("market_return"),
            (F.max("sentiment_mean") - F.min("sentiment_mean")).alias("spread"),
        )
        .where(F.col("spread") > LEAST_SPREAD)
    )
    # One row per bar time is left, 2,190 a year, whatever the number of assets.
    so_far = Window.orderBy("ts_open").rowsBetween(Window.unboundedPreceding, 0)
    return bars.select(
        "ts_open", "assets", "portfolio_return", "market_return", F.sum("portfolio_return").over(so_far).alias("cumulative_return")
    )
