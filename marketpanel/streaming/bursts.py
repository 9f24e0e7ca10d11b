"""Bursts of posts kept current while posts stream in, in any order and however late.

Each micro-batch writes three parts of its own: the slots and authors of its
posts, and every burst that they extend, join or start, counted anew from all
slots so far. A burst never shrinks or splits, so a reader takes those that no
other one covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.operators.bursts import (
    AUTHOR_SCHEMA, BURST_COLUMNS, SLOT_SCHEMA, bursts, post_slots, slot_authors, slots_in_bursts,
)
from marketpanel.schemas import POSTS
from marketpanel.streaming.tables import read_batches, run_available, write_batch

BURSTS_SCHEMA = "asset string, first_post long, last_post long, posts long, authors long, upvotes long"
_BATCH = ", batch_id long"


def update_bursts(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the posts of one micro-batch and write the bursts that they change."""
    spark = batch.sparkSession
    write_batch(post_slots(batch), f"{root}/slots", batch_id)
    write_batch(slot_authors(batch), f"{root}/authors", batch_id)
    slots = read_batches(spark, f"{root}/slots", SLOT_SCHEMA + _BATCH, batch_id + 1)
    authors = read_batches(spark, f"{root}/authors", AUTHOR_SCHEMA + _BATCH, batch_id + 1)
    new = slots.where(F.col("batch_id") == batch_id).select("asset", "slot").distinct()
    placed = slots_in_bursts(slots.join(new.select("asset").distinct(), "asset", "left_semi"))
    changed = placed.join(new, ["asset", "slot"]).select("asset", "burst").distinct()
    write_batch(bursts(placed.join(changed, ["asset", "burst"], "left_semi"), authors), f"{root}/bursts", batch_id)


def current_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The bursts that no larger or later one replaced."""
    written = read_batches(spark, f"{root}/bursts", BURSTS_SCHEMA + _BATCH)
    order = Window.partitionBy("asset").orderBy("first_post", F.desc("last_post"), F.desc("batch_id"))
    covered = F.max("last_post").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return written.withColumn("covered", covered).where("covered IS NULL OR last_post > covered").select(*BURST_COLUMNS)


def stream_bursts(
    spark: SparkSession, landed_dir: str, root: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the post stream over the files available now and return the bursts.

    ``root`` holds the stream's checkpoint and parts; call again with the same
    one to go on after a stop.
    """
    reader = spark.readStream.schema(POSTS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landed_dir).writeStream.foreachBatch(lambda df, batch_id: update_bursts(df, batch_id, root))
    run_available(writer, f"{root}/checkpoint")
    return current_bursts(spark, root)
