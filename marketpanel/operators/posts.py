"""Social posts: parsing landed forum and tweet records into post rows.

Each parser is a single projection plus filter, so it fuses into the scan's
whole-stage codegen; tagging scans a text once with one JVM regex. A record
that cannot be parsed (NULL id or time) is skipped, as are texts under the
minimum length where the source applies one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collections.abc import Sequence

from marketpanel.config import (
    ASSETS, COMMENT_MAX_CHARS, MIN_TEXT_CHARS, SUBMISSION_MAX_CHARS, TWEET_MAX_CHARS,
)
from marketpanel.functions import bar_open, cut, epoch_seconds, strip_white_space, tag_asset
from marketpanel.schemas import POSTS

POST_COLUMNS = POSTS.fieldNames()
# Columns kept by the internal parsers for ordering and de-duplication.
LINEAGE = ["fetched_at", "arrival_seq"]
# Each parser also passes through the record columns named in ``carry``.


def _post_row(
    post_id: Column, platform: str, asset: Column, source: Column, post_ts: Column,
    text_body: Column, author: Column, upvotes: Column, comments: Column, shares: Column,
    is_original: bool, ingested_at: Column,
) -> list[Column]:
    return [
        post_id.cast("string").alias("post_id"),
        F.lit(platform).alias("platform"),
        asset.cast("string").alias("asset"),
        source.cast("string").alias("source"),
        post_ts.cast("long").alias("post_ts"),
        text_body.alias("text_body"),
        author.cast("string").alias("author"),
        upvotes.cast("long").alias("upvotes"),
        comments.cast("long").alias("comments"),
        shares.cast("long").alias("shares"),
        F.lit(is_original).alias("is_original"),
        ingested_at.cast("long").alias("ingested_at"),
    ]


def _ingested(now: int | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now)


def submission_rows(
    records: DataFrame, now: int | Column, carry: tuple[str, ...] = (), assets: Sequence[str] = ASSETS
) -> DataFrame:
    """Submissions as posts plus ``fetched_at`` and ``arrival_seq``.

    Text is title and body joined by a space and stripped of white space at
    both ends; the tag sees the whole text before the cut to 4,000 code points.
    ``assets`` are the tag's candidates, in priority order.
    """
    text = strip_white_space(
        F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("selftext"), F.lit("")))
    )
    parsed = records.filter(F.col("id").isNotNull() & F.col("created_utc").isNotNull()).withColumn("_text", text)
    kept = parsed.filter(F.length("_text") >= MIN_TEXT_CHARS)
    row = _post_row(
        F.col("id"), "reddit", tag_asset(F.col("_text"), assets), F.col("subreddit"),
        F.floor("created_utc"), cut(F.col("_text"), SUBMISSION_MAX_CHARS), F.col("author"),
        F.col("score"), F.col("num_comments"), F.lit(0), True, _ingested(now),
    )
    return kept.select(*row, *LINEAGE, *carry)


def comment_rows(records: DataFrame, now: int | Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Comments as posts plus lineage: id prefixed with ``c_``, body not
    stripped, tag on the whole body, cut to 2,000 code points."""
    parsed = records.filter(F.col("id").isNotNull() & F.col("created_utc").isNotNull()).withColumn(
        "_text", F.coalesce(F.col("body"), F.lit(""))
    )
    kept = parsed.filter(F.length("_text") >= MIN_TEXT_CHARS)
    row = _post_row(
        F.concat(F.lit("c_"), F.col("id")), "reddit", tag_asset(F.col("_text")), F.col("subreddit"),
        F.floor("created_utc"), cut(F.col("_text"), COMMENT_MAX_CHARS), F.col("author"),
        F.col("score"), F.lit(0), F.lit(0), False, _ingested(now),
    )
    return kept.select(*row, *LINEAGE, *carry)


def archive_tweet_text() -> Column:
    """First non-empty of ``rawContent`` and ``content``, else the empty string."""
    return F.coalesce(F.nullif(F.col("rawContent"), F.lit("")), F.nullif(F.col("content"), F.lit("")), F.lit(""))


def archive_tweet_rows(records: DataFrame, now: int | Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Archive-search tweets as posts plus lineage, tagged with the searched asset."""
    parsed = records.filter(F.col("id").isNotNull() & F.col("date").isNotNull()).withColumn(
        "_text", archive_tweet_text()
    )
    kept = parsed.filter(F.length("_text") >= MIN_TEXT_CHARS)
    username = F.col("user.username")
    row = _post_row(
        F.col("id"), "twitter", F.col("search_asset"), username, epoch_seconds(F.col("date")),
        cut(F.col("_text"), TWEET_MAX_CHARS), username,
        F.coalesce(F.col("likeCount"), F.lit(0)), F.coalesce(F.col("replyCount"), F.lit(0)),
        F.coalesce(F.col("retweetCount"), F.lit(0)), True, _ingested(now),
    )
    return kept.select(*row, *LINEAGE, *carry)


def api_tweet_rows(records: DataFrame, now: int | Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Recent tweets as posts plus lineage; no length filter, NULL text as ''."""
    metrics = F.col("public_metrics")
    author = F.col("author_id").cast("string")
    row = _post_row(
        F.col("id"), "twitter", F.col("search_asset"), author, epoch_seconds(F.col("created_at")),
        cut(F.coalesce(F.col("text"), F.lit("")), TWEET_MAX_CHARS), author,
        F.coalesce(metrics.getField("like_count"), F.lit(0)),
        F.coalesce(metrics.getField("reply_count"), F.lit(0)),
        F.coalesce(metrics.getField("retweet_count"), F.lit(0)), True, _ingested(now),
    )
    return records.filter(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(*row, *LINEAGE, *carry)


def _public(rows: DataFrame) -> DataFrame:
    return rows.select(*POST_COLUMNS, "arrival_seq")


def normalize_submissions(records: DataFrame, now: int) -> DataFrame:
    return _public(submission_rows(records, now))


def normalize_comments(records: DataFrame, now: int) -> DataFrame:
    return _public(comment_rows(records, now))


def normalize_archive_tweets(records: DataFrame, now: int) -> DataFrame:
    return _public(archive_tweet_rows(records, now))


def normalize_api_tweets(records: DataFrame, now: int) -> DataFrame:
    """Every recent-tweet record as a post row (records without id or time have
    no key and cannot be stored)."""
    return _public(api_tweet_rows(records, now))


def conform_posts(records: DataFrame) -> DataFrame:
    """Recent-tweet records with default post columns filled and violations named.

    ``not_null`` when the id or time is missing, else ``duplicate_key`` when
    another record without a ``not_null`` violation has the same id.
    """
    metrics = F.col("public_metrics")
    missing = F.col("id").isNull() | F.col("created_at").isNull()
    offered = F.count(F.when(~missing, 1)).over(Window.partitionBy("id"))
    violation = F.when(missing, F.lit("not_null")).when(offered > 1, F.lit("duplicate_key"))
    return records.select(
        "arrival_seq",
        F.col("id").cast("string").alias("post_id"),
        F.coalesce(metrics.getField("like_count"), F.lit(0)).cast("long").alias("upvotes"),
        F.coalesce(metrics.getField("reply_count"), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(metrics.getField("retweet_count"), F.lit(0)).cast("long").alias("shares"),
        F.lit(True).alias("is_original"),
        violation.alias("violation"),
    )


def tag_posts(posts: DataFrame) -> DataFrame:
    """Each stored post's tag from its stored text."""
    return posts.select("platform", "post_id", tag_asset(F.col("text_body")).alias("tag"))


def post_activity_bars(posts: DataFrame) -> DataFrame:
    """Attention per asset, 4-hour bar and platform: posts, summed engagement and
    distinct authors, over tagged posts whether scored or not."""
    return (
        posts.filter(F.col("asset").isNotNull())
        .withColumn("ts_open", bar_open(F.col("post_ts")))
        .groupBy("asset", "ts_open", "platform")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.coalesce("upvotes", F.lit(0))).cast("long").alias("upvotes"),
            F.sum(F.coalesce("comments", F.lit(0))).cast("long").alias("comments"),
            F.sum(F.coalesce("shares", F.lit(0))).cast("long").alias("shares"),
            F.countDistinct("author").alias("authors"),
        )
    )
