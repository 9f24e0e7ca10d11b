"""Ranges of bars that a series lacks, so that they can be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.bars import interval_seconds
from marketpanel.schemas import SERIES_KEY


def missing_ranges(bars: DataFrame, now: int) -> DataFrame:
    """One row per hole of a series: its first and last missing open time and their number.

    A hole lies between a bar and the next one, or between the last bar and
    ``now``, where only bars that have closed count. Each is computed from the
    two bars around it, so a hole of a million bars costs one row. Series of
    unknown bar length are left out; nothing is missing before a series' first
    bar, and a bar with faulty values isn't missing.
    """
    step, opened = F.col("step"), F.col("ts_open")
    known = bars.select(*SERIES_KEY, "ts_open", interval_seconds(F.col("interval")).alias("step")).where(step.isNotNull())
    following = F.lead("ts_open").over(Window.partitionBy(*SERIES_KEY).orderBy("ts_open"))
    latest = F.coalesce(following - 1, F.lit(now) - step)
    holes = known.withColumn("missing_bars", F.floor((latest - opened) / step).cast("long")).where("missing_bars >= 1")
    return holes.select(
        *SERIES_KEY,
        (opened + step).alias("first_missing"),
        (opened + step * F.col("missing_bars")).alias("last_missing"),
        "missing_bars",
    )
