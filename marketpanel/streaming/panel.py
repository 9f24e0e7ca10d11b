"""The research panel kept current while bars and post scores arrive as streams.

Both sources feed one query, so one checkpoint covers them and each micro-batch
has the panel to itself. A batch merges its bars into the bar table and its
scores into the score state, then writes anew the days of the panel that these
change; all other days keep their files. What a record changes:

- a bar: its own row, the returns of rows up to 12 bars earlier, and momentum
  and volatility of the next six rows of its asset, however far away they are;
- a score: the sentiment of its post's bar and velocities up to a day later.

To find the rows next to a changed bar, a batch that brings bars reads asset and
time of the panel's series, but whole bars only of the days that it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.config import BAR_SECONDS, DAY_SECONDS
from marketpanel.operators.bars import normalize_bars, panel_series
from marketpanel.operators.panel import research_panel
from marketpanel.operators.sentiment import approx_median, sentiment_bars, with_sentiment_velocity
from marketpanel.schemas import BAR_FEED, PANEL, PANEL_COLUMNS, PANEL_KEY, POST_SCORES
from marketpanel.sources.days import day_name, read_days, write_days
from marketpanel.streaming.bars import ROWS_SCHEMA, merge_bar_batch, start_bar_table
from marketpanel.streaming.sentiment import add_scores, post_index, scored_days
from marketpanel.streaming.tables import (
    START, complete_batches, current_days, initialize, list_days, new_attempt, run_available,
)

SENTIMENT_SCHEMA = (
    "asset string, ts_open long, platform string, model_name string, post_count long, sentiment_mean double, "
    "sentiment_weighted double, bull_ratio double, bear_ratio double, controversy_score double"
)
ROWS_BACK, BARS_AHEAD = 6, 12


def _days(spark: SparkSession, held: dict[str, str], names: Iterable[str], schema: str) -> DataFrame:
    return read_days(spark, [held[name] for name in names if name in held], schema)


def _rows_changed_by(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Times of the rows of ``series`` whose prices or price features the landed ``bars`` change."""
    landed = panel_series(normalize_bars(bars, F.col("fetched_at"))).select(*PANEL_KEY, F.lit(True).alias("_new")).distinct()
    in_order = Window.partitionBy("asset").orderBy("ts_open")
    before = F.max("_new").over(in_order.rowsBetween(-ROWS_BACK, 0))
    ahead = F.max("_new").over(in_order.rangeBetween(0, BARS_AHEAD * BAR_SECONDS))
    marked = series.join(landed, PANEL_KEY, "left").select("ts_open", F.coalesce(before, ahead).alias("_changed"))
    return marked.where("_changed").select("ts_open")


def _days_behind(series: DataFrame, days: list[str]) -> list[str]:
    """The days that hold the bars from which the price features of ``days`` are computed."""
    in_order = Window.partitionBy("asset").orderBy("ts_open")
    back = F.collect_list("ts_open").over(in_order.rowsBetween(-ROWS_BACK, 0))
    ahead = F.array(*[F.col("ts_open") + k * BAR_SECONDS for k in range(1, BARS_AHEAD + 1)])
    rows = series.select("ts_open", F.concat(back, ahead).alias("_times")).where(day_name(F.col("ts_open")).isin(days))
    return [row[0] for row in rows.select(F.explode("_times").alias("t")).select(day_name(F.col("t"))).distinct().collect()]


def update_panel_batch(batch: DataFrame, batch_id: int, runs: DataFrame, root: str, now: int, model_name: str) -> None:
    """Merge a micro-batch of landed bars (``bar``) and scores (``score``) and renew the panel days they change."""
    spark = batch.sparkSession
    batch = batch.persist()
    bars, scores = (batch.where(F.col(part).isNotNull()).select(f"{part}.*") for part in ("bar", "score"))

    merge_bar_batch(bars, batch_id, f"{root}/bars", f"{root}/quarantine")
    bar_days = current_days(spark, f"{root}/bars", batch_id + 1)
    series = panel_series(read_days(spark, bar_days.values(), ROWS_SCHEMA)).select(*PANEL_KEY)

    keyed = add_scores(scores, batch_id, runs, f"{root}/posts", f"{root}/scores")
    scored = scored_days(keyed, batch_id, f"{root}/posts", f"{root}/scores")[1].withColumn("platform", F.lit("all"))
    # The panel has no median, so Spark drops this one unused.
    of_days = sentiment_bars(scored, None, approx_median()).selectExpr(*[c.split()[0] for c in SENTIMENT_SCHEMA.split(", ")])
    renewed = write_days(of_days, new_attempt(f"{root}/sentiment", batch_id), "sentiment_bars")
    sentiment_days = current_days(spark, f"{root}/sentiment", batch_id) | renewed
    list_days(spark, f"{root}/sentiment", sentiment_days, batch_id)

    by_scores = read_days(spark, renewed.values(), SENTIMENT_SCHEMA).select(
        F.explode(F.array(F.col("ts_open"), F.col("ts_open") + DAY_SECONDS)).alias("ts_open")
    )
    changed = _rows_changed_by(bars, series).union(by_scores)
    pairs = changed.select(day_name(F.col("ts_open")), day_name(F.col("ts_open") - DAY_SECONDS)).distinct().collect()
    days = sorted({day for day, _ in pairs})
    panel_days = current_days(spark, f"{root}/panel", batch_id)
    if days:
        prices = _days(spark, bar_days, _days_behind(series, days), ROWS_SCHEMA)
        sentiment = _days(spark, sentiment_days, sorted({day for pair in pairs for day in pair}), SENTIMENT_SCHEMA)
        rows = research_panel(prices, with_sentiment_velocity(sentiment), model_name, now)
        rows = rows.where(day_name(F.col("ts_open")).isin(days))
        panel_days |= write_days(rows, new_attempt(f"{root}/panel", batch_id), "panel_state")
    list_days(spark, f"{root}/panel", panel_days, batch_id)
    batch.unpersist()


def start_panel(store: DataFrame, posts: DataFrame, root: str, now: int, model_name: str) -> None:
    """Write the tables that the stream starts from, unless an earlier start did: bars without any score."""
    spark = store.sparkSession
    start_bar_table(store, f"{root}/bars")
    initialize(post_index(posts), f"{root}/posts", ["day"])
    if START not in complete_batches(spark, f"{root}/panel/lists"):
        list_days(spark, f"{root}/sentiment", {}, START)
        unscored = with_sentiment_velocity(spark.createDataFrame([], SENTIMENT_SCHEMA))
        rows = research_panel(store, unscored, model_name, now)
        list_days(spark, f"{root}/panel", write_days(rows, new_attempt(f"{root}/panel", START), "panel_state"), START)


def stream_panel(
    spark: SparkSession, store: DataFrame, posts: DataFrame, runs: DataFrame, landed: dict[str, tuple[str, str]],
    root: str, now: int, model_name: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream all landed bars and scores available now into the panel below ``root`` and return it.

    ``landed`` gives folder and file pattern of ``bar_feed`` and ``post_scores``.
    Call again with the same ``root`` to go on after a stop.
    """
    start_panel(store, posts, root, now, model_name)
    runs = runs.where(F.col("model_name") == model_name)

    def source(table: str, schema) -> DataFrame:
        folder, names = landed[table]
        reader = spark.readStream.schema(schema).option("pathGlobFilter", names)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder).select(F.struct("*").alias("record"))

    none = F.lit(None)
    bars = source("bar_feed", BAR_FEED).select(F.col("record").alias("bar"), none.cast(POST_SCORES).alias("score"))
    scores = source("post_scores", POST_SCORES).select(none.cast(BAR_FEED).alias("bar"), F.col("record").alias("score"))
    writer = bars.union(scores).writeStream.foreachBatch(
        lambda df, batch_id: update_panel_batch(df, batch_id, runs, root, now, model_name)
    )
    run_available(writer, f"{root}/checkpoint")
    return panel_table(spark, root)


def panel_table(spark: SparkSession, root: str) -> DataFrame:
    """The panel as of the last complete micro-batch."""
    return read_days(spark, current_days(spark, f"{root}/panel").values(), PANEL).select(*PANEL_COLUMNS)
