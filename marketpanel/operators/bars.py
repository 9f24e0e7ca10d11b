"""Price bars: parsing landed bar arrays, selection windows and price features.

Features that look back or forward run as window functions partitioned by the
series (or by asset within the panel's series). A series holds at most one row
per bar length of history (2,190 rows per year of 4-hour bars), so a window
task's size is bounded by the time span, not by the data volume; parallelism
comes from the number of series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import (
    BAR_SECONDS, DAY_SECONDS, INCREMENTAL_FIRST_DAYS, INTERVAL_SECONDS, PANEL_EXCHANGE,
    PANEL_INTERVAL,
)
from marketpanel.functions import first_per_key, log_ratio, positive_log
from marketpanel.schemas import BAR_KEY, BARS, SERIES_KEY

BAR_COLUMNS = BARS.fieldNames()


def interval_seconds(interval: Column) -> Column:
    """Seconds of a bar interval label; NULL for an unknown label."""
    mapping = F.create_map(*[x for k, v in INTERVAL_SECONDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, interval).cast("long")


def bar_violation(feed: DataFrame) -> Column:
    """Why a landed bar record cannot become a bar, or NULL if it can."""
    bar = F.col("bar")
    first_six_null = F.exists(F.slice(bar, 1, 6), lambda v: v.isNull())
    return (
        F.when(bar.isNull(), F.lit("bar_missing"))
        .when(F.size(bar) < 6, F.lit("bar_too_short"))
        .when(first_six_null, F.lit("bar_value_missing"))
        .when(interval_seconds(F.col("interval")).isNull(), F.lit("unknown_interval"))
    )


def _parsed(feed: DataFrame, ingested_at: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    bar = F.col("bar")
    ts_open = F.floor(F.get(bar, 0) / 1000).cast("long")
    return feed.select(
        "asset", "exchange", "interval",
        ts_open.alias("ts_open"),
        (ts_open + interval_seconds(F.col("interval")) - 1).alias("ts_close"),
        F.get(bar, 1).alias("open"),
        F.get(bar, 2).alias("high"),
        F.get(bar, 3).alias("low"),
        F.get(bar, 4).alias("close"),
        F.get(bar, 5).alias("volume"),
        (F.get(bar, 4) * F.get(bar, 5)).alias("volume_usd"),
        F.lit(None).cast("long").alias("trade_count"),
        ingested_at.cast("long").alias("ingested_at"),
        "arrival_seq",
        *carry,
    )


def normalize_bars(feed: DataFrame, ingested_at: Column | int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid landed bar records as bar rows, one per record, keeping ``arrival_seq``.

    ``ts_open`` is the open time in whole seconds, ``ts_close`` the last second
    of the bar, ``volume_usd = close * volume``. ``ingested_at`` is a value or a
    column of the record (such as ``fetched_at``). Repeated keys are kept.
    Record columns named in ``carry`` pass through.
    """
    if not isinstance(ingested_at, Column):
        ingested_at = F.lit(ingested_at)
    valid = feed.filter(bar_violation(feed).isNull())
    return _parsed(valid, ingested_at, carry)


def quarantined_bars(feed: DataFrame) -> DataFrame:
    """Landed bar records that cannot become bars, with the reason."""
    return feed.withColumn("reason", bar_violation(feed)).filter(F.col("reason").isNotNull())


def conform_bars(feed: DataFrame) -> DataFrame:
    """Each landed bar record checked against the bar table's constraints.

    ``violation`` is ``not_null`` when a required bar value is missing or the
    interval is unknown, else ``duplicate_key`` when another record without a
    ``not_null`` violation has the same key, else NULL.
    """
    bar = F.col("bar")
    ts_open = F.when(F.get(bar, 0).isNotNull(), F.floor(F.get(bar, 0) / 1000).cast("long"))
    checked = feed.select(
        "arrival_seq", "asset", "exchange", "interval",
        ts_open.alias("ts_open"),
        bar_violation(feed).isNotNull().alias("_missing"),
    )
    key = Window.partitionBy(*BAR_KEY)
    offered = F.count(F.when(~F.col("_missing"), 1)).over(key)
    violation = F.when(F.col("_missing"), F.lit("not_null")).when(offered > 1, F.lit("duplicate_key"))
    return checked.select(
        "arrival_seq", "asset", "exchange", "interval", "ts_open", violation.alias("violation")
    )


def backfill_bars(bars: DataFrame, now: int, lookback_days: int) -> DataFrame:
    """Bars opening within the lookback window, for all series at once."""
    return bars.filter(F.col("ts_open") >= F.lit(now - lookback_days * DAY_SECONDS))


def last_bar_cursor(store: DataFrame) -> DataFrame:
    """The latest stored open time per series."""
    return store.groupBy(*SERIES_KEY).agg(F.max("ts_open").alias("last_ts"))


def incremental_bars(
    bars: DataFrame, store: DataFrame, now: int, first_days: int = INCREMENTAL_FIRST_DAYS,
    overlap_bars: int = 0,
) -> DataFrame:
    """Bars strictly after their series' stored cursor; for a series never
    stored, bars from the last ``first_days`` days. Late bars at or before the
    cursor (holes, corrections) are not selected, unless ``overlap_bars`` moves
    the cursor back by that many bar lengths so the newest stored bars (which
    may have been stored while still open) are refreshed.

    The cursor is an aggregate with one row per series, joined on the series.
    """
    cursor = last_bar_cursor(store)
    joined = bars.join(cursor, SERIES_KEY, "left")
    start = F.col("last_ts") - F.lit(overlap_bars) * interval_seconds(F.col("interval"))
    keep = F.when(
        F.col("last_ts").isNull(), F.col("ts_open") >= F.lit(now - first_days * DAY_SECONDS)
    ).otherwise(F.col("ts_open") > start)
    return joined.filter(keep).select(*bars.columns)


def bar_shape_features(bars: DataFrame) -> DataFrame:
    """Log dollar volume (NULL unless positive) and (high - low) / open."""
    return bars.select(
        *BAR_KEY,
        positive_log(F.col("volume_usd")).alias("log_volume"),
        F.try_divide(F.col("high") - F.col("low"), F.col("open")).alias("bar_range"),
    )


def with_momentum(bars: DataFrame, partition: list[str]) -> DataFrame:
    """Add ln(close / close k rows earlier) for k = 1 and 6 within ``partition``.

    Rows, not time: the earlier row may lie across missing bars.
    """
    w = Window.partitionBy(*partition).orderBy("ts_open")
    return bars.withColumns({
        "price_momentum_1": log_ratio(F.col("close"), F.lag("close", 1).over(w)),
        "price_momentum_6": log_ratio(F.col("close"), F.lag("close", 6).over(w)),
    })


def price_momentum(bars: DataFrame) -> DataFrame:
    """Per series, 1-row and 6-row log price change."""
    return with_momentum(bars, SERIES_KEY).select(*BAR_KEY, "price_momentum_1", "price_momentum_6")


def panel_series(bars: DataFrame, exchange: str = PANEL_EXCHANGE, interval: str = PANEL_INTERVAL) -> DataFrame:
    """The bars of the panel's series (one exchange and interval)."""
    return bars.filter((F.col("exchange") == exchange) & (F.col("interval") == interval))


def with_forward_returns(bars: DataFrame, now: int, horizons: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Add ``ret_kbar = ln(close[t + k bars] / close[t])`` per asset.

    The later bar must open exactly k bar lengths later and be closed at
    ``now``; missing bars are not skipped over. Exact time offsets use a range
    frame of width zero on ``ts_open``.
    """
    w = Window.partitionBy("asset").orderBy("ts_open")
    closed = F.when(F.col("ts_close") < F.lit(now), F.col("close"))
    cols = {}
    for k in horizons:
        ahead = F.max(closed).over(w.rangeBetween(k * BAR_SECONDS, k * BAR_SECONDS))
        cols[f"ret_{k}bar"] = log_ratio(ahead, F.col("close"))
    return bars.withColumns(cols)


def forward_returns(store: DataFrame, now: int) -> DataFrame:
    """Forward log returns over 1, 3, 6 and 12 bars for each panel-series bar."""
    return with_forward_returns(panel_series(store), now).select(
        "asset", "ts_open", "ret_1bar", "ret_3bar", "ret_6bar", "ret_12bar"
    )


def with_realized_volatility(bars_with_momentum: DataFrame, window_rows: int = 6) -> DataFrame:
    """Add the sample std of ``price_momentum_1`` over this row and the five before
    it, NULL unless all six exist and are non-null. Not annualised."""
    w = Window.partitionBy("asset").orderBy("ts_open").rowsBetween(-(window_rows - 1), 0)
    m = F.col("price_momentum_1")
    vol = F.when(F.count(m).over(w) == window_rows, F.stddev_samp(m).over(w))
    return bars_with_momentum.withColumn(f"realized_vol_{window_rows}", vol)


def realized_volatility(store: DataFrame) -> DataFrame:
    bars = with_momentum(panel_series(store), ["asset"])
    return with_realized_volatility(bars).select("asset", "ts_open", "realized_vol_6")


def latest_bars(store: DataFrame) -> DataFrame:
    """The whole latest bar of each asset across exchanges and intervals; ties go
    to the smallest exchange, then interval."""
    return first_per_key(
        store, ["asset"], [F.col("ts_open").desc(), F.col("exchange"), F.col("interval")]
    ).select(*BAR_COLUMNS)
