"""Sentiment bars kept current while post scores arrive as a stream.

The post table is fixed while the stream runs, so it is indexed once at the
start: tagged posts with their bar and weights, partitioned by the UTC day of
the bar. The state is the latest successful score per (platform, post_id,
model) of an indexed post, partitioned by that same day. Each micro-batch:

1. joins its scores to the fixed run table and keeps, per post and model, the
   newest successful one (largest ``scored_at``, then larger ``run_id``); it
   joins them to the index, dropping scores of untagged or unknown posts,
   which no bar counts;
2. adds them to the state as its own part; of all parts the newest score wins,
   so a score arriving after a newer one changes nothing and replays are no-ops;
3. recomputes every bar holding a post whose score changed from the state and
   index of those days only, and appends those bars to a ``batch_id``
   partitioned table; a bar's current value is its latest recomputation.

Reads of the state and the index are pruned to the touched days with a
partition filter, so a batch costs what its days hold, not the whole history
(the index join that finds those days reads only post keys and days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.config import DAY_SECONDS
from marketpanel.functions import first_per_key
from marketpanel.operators.sentiment import SENTIMENT_KEY, post_weights, sentiment_bars
from marketpanel.schemas import POST_SCORES, SENTIMENT_BAR_COLUMNS
from marketpanel.streaming.tables import (
    initialize, materialize, read_batches, run_available, touched_partitions, write_batch,
)

INDEX_SCHEMA = (
    "platform string, post_id string, asset string, ts_open long, engagement_weight double, "
    "upvote_weight double, day long"
)
STATE_SCHEMA = (
    "platform string, post_id string, model_name string, run_id string, compound double, "
    "scored_at long, day long, batch_id long"
)
BARS_SCHEMA = (
    "asset string, ts_open long, platform string, model_name string, post_count long, "
    "weighted_post_count double, sentiment_mean double, sentiment_median double, "
    "sentiment_std double, sentiment_weighted double, batch_id long"
)
STATE_KEY = ["platform", "post_id", "model_name"]
STATE_COLUMNS = [*STATE_KEY, "run_id", "compound", "scored_at", "day"]


def _newest_first() -> list:
    return [F.col("scored_at").desc(), F.col("run_id").desc()]


def post_index(posts: DataFrame) -> DataFrame:
    """Tagged posts with bar, weights and the bar's day (the partition column)."""
    return post_weights(posts).withColumn("day", F.floor(F.col("ts_open") / DAY_SECONDS).cast("long"))


def add_scores(batch: DataFrame, batch_id: int, runs: DataFrame, index_path: str, state_path: str) -> DataFrame:
    """Add a micro-batch's newest scores of indexed posts to the state; return them with their day."""
    index = batch.sparkSession.read.schema(INDEX_SCHEMA).parquet(index_path)
    scores = batch.filter(F.col("compound").isNotNull()).join(
        runs.select("run_id", "model_name"), "run_id", "inner"
    )
    newest = first_per_key(scores, STATE_KEY, _newest_first())
    keyed = materialize(
        newest.join(index.select("platform", "post_id", "day"), ["platform", "post_id"], "inner")
        .select(*STATE_COLUMNS)
    )
    write_batch(keyed, state_path, batch_id, ["day"])
    return keyed


def scored_days(keyed: DataFrame, batch_id: int, index_path: str, state_path: str) -> tuple[DataFrame, DataFrame]:
    """The indexed posts of the days in ``keyed``, and the same posts with their latest score per model."""
    spark = keyed.sparkSession
    days = keyed.select("day").distinct()
    day_index = touched_partitions(spark.read.schema(INDEX_SCHEMA).parquet(index_path), days, "day")
    state = touched_partitions(read_batches(spark, state_path, STATE_SCHEMA, batch_id + 1), days, "day")
    latest = first_per_key(state, STATE_KEY, _newest_first())
    return day_index, day_index.join(latest.select("platform", "post_id", "model_name", "compound"), ["platform", "post_id"])


def update_sentiment_batch(
    batch: DataFrame, batch_id: int, runs: DataFrame, index_path: str, state_path: str, bars_path: str
) -> None:
    keyed = add_scores(batch, batch_id, runs, index_path, state_path)
    day_index, scored = scored_days(keyed, batch_id, index_path, state_path)
    touched = (
        keyed.select("platform", "post_id", "model_name")
        .join(day_index.select("platform", "post_id", "asset", "ts_open"), ["platform", "post_id"], "inner")
        .select("asset", "ts_open", "platform", "model_name")
        .distinct()
    )
    recomputed = sentiment_bars(scored, None).join(touched, SENTIMENT_KEY, "left_semi").select(*SENTIMENT_BAR_COLUMNS)
    write_batch(recomputed, bars_path, batch_id)


def current_sentiment_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Each bar's latest recomputation."""
    bars = read_batches(spark, bars_path, BARS_SCHEMA)
    return first_per_key(bars, SENTIMENT_KEY, [F.col("batch_id").desc()]).select(*SENTIMENT_BAR_COLUMNS)


def stream_sentiment(
    spark: SparkSession, posts: DataFrame, runs: DataFrame, landed_dir: str, state_path: str,
    bars_path: str, checkpoint: str, file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None, index_path: str | None = None,
) -> DataFrame:
    """Run the score stream over the files available now; return the bars.
    The post index is written next to the state unless ``index_path`` is given."""
    index_path = index_path or f"{state_path.rstrip('/')}_post_index"
    initialize(post_index(posts), index_path, ["day"])
    reader = spark.readStream.schema(POST_SCORES).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landed_dir).writeStream.foreachBatch(
        lambda df, batch_id: update_sentiment_batch(df, batch_id, runs, index_path, state_path, bars_path)
    )
    run_available(writer, checkpoint)
    return current_sentiment_bars(spark, bars_path)
