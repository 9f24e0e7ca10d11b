"""Bursts of attention: unbroken runs of an asset's posts.

A post within four hours of the one before belongs to the same burst. Two posts
in the same four-hour slot are always that close, so the posts of a slot stay
together, and bursts are runs of slots. Slots are small sums that can be added
up in any order; an asset has at most six a day, however many posts it gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BURST_GAP = 14400
SLOT_SCHEMA = "asset string, slot long, first_post long, last_post long, posts long, upvotes long"
AUTHOR_SCHEMA = "asset string, slot long, author string"
BURST_COLUMNS = ["asset", "first_post", "last_post", "posts", "authors", "upvotes"]


def _slot() -> Column:
    return F.floor(F.col("post_ts") / BURST_GAP).alias("slot")


def post_slots(posts: DataFrame) -> DataFrame:
    """Tagged posts summed up per asset and slot."""
    return posts.where(F.col("asset").isNotNull()).groupBy("asset", _slot()).agg(
        F.min("post_ts").alias("first_post"),
        F.max("post_ts").alias("last_post"),
        F.count("*").alias("posts"),
        F.sum(F.coalesce("upvotes", F.lit(0))).alias("upvotes"),
    )


def slot_authors(posts: DataFrame) -> DataFrame:
    """The distinct authors of every slot."""
    return posts.where(F.col("asset").isNotNull() & F.col("author").isNotNull()).select("asset", _slot(), "author").distinct()


def slots_in_bursts(slots: DataFrame) -> DataFrame:
    """``slots``, added up where one occurs several times, each with ``burst``, the first post of its burst."""
    whole = slots.groupBy("asset", "slot").agg(
        F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"),
        F.sum("posts").alias("posts"), F.sum("upvotes").alias("upvotes"),
    )
    order = Window.partitionBy("asset").orderBy("slot")
    begins = F.coalesce(F.col("first_post") - F.lag("last_post").over(order) >= BURST_GAP, F.lit(True))
    started = whole.withColumn("start", F.when(begins, F.col("first_post")))
    return started.withColumn("burst", F.last("start", ignorenulls=True).over(order)).drop("start")


def bursts(placed: DataFrame, authors: DataFrame) -> DataFrame:
    """One row per burst, from its slots and their authors. An author of several slots counts once."""
    known = placed.select("asset", "slot", "burst").join(authors, ["asset", "slot"])
    counted = known.select("asset", "burst", "author").distinct().groupBy("asset", "burst").agg(F.count("*").alias("authors"))
    summed = placed.groupBy("asset", "burst").agg(
        F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"),
        F.sum("posts").alias("posts"), F.sum("upvotes").alias("upvotes"),
    )
    return summed.join(counted, ["asset", "burst"], "left").fillna(0, ["authors"]).select(*BURST_COLUMNS)


def post_bursts(posts: DataFrame) -> DataFrame:
    """The bursts of all ``posts`` at once."""
    return bursts(slots_in_bursts(post_slots(posts)), slot_authors(posts))
