"""Research jobs: judging the sentiment signal, and the whole run from landed
records to the panel.

Like the jobs of :mod:`marketpanel.jobs`, each reads the tables of a data
directory and returns a DataFrame; ``now`` is the run's as-of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import config, jobs
from marketpanel.functions import utc_date
from marketpanel.jobs import SNAPSHOT_NOW
from marketpanel.operators import panel as P
from marketpanel.operators import quality as Q
from marketpanel.operators import sentiment as S
from marketpanel.operators import signal as SI
from marketpanel.operators import summaries as SU
from marketpanel.operators.agreement import model_agreement as agreement
from marketpanel.operators.events import post_event_study as event_study
from marketpanel.operators.gaps import missing_ranges
from marketpanel.operators.valences import learn_word_valences as fitted_valences, word_sets
from marketpanel.plans.ledger import RunLedger
from marketpanel.schemas import SENTIMENT_BARS
from marketpanel.sources import Tables, new_location, read_parquet, write_new_version

MODEL_RUN_ID = "model-run"


def bar_refetch_ranges(spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW) -> DataFrame:
    """After landed bars are merged, the ranges of bars that each series still lacks."""
    return missing_ranges(jobs.ingest_bars_batch(spark, data_dir, now), now)


def walk_forward_forecast(spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW) -> DataFrame:
    """Each bar's next return, forecast from its sentiment by a line fitted to earlier bars only."""
    return SI.walk_forward_forecast(jobs.model_panel(Tables(spark, data_dir), now))


def sentiment_backtest(spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW) -> DataFrame:
    """Returns of a portfolio that buys the best-liked assets and sells the least-liked, bar by bar."""
    return SI.sentiment_backtest(jobs.model_panel(Tables(spark, data_dir), now))


def post_event_study(spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW) -> DataFrame:
    """Per tagged post, the price known when it was written and the returns that followed."""
    t = Tables(spark, data_dir)
    return event_study(t.post_store, t.bar_store, now)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of sentiment models, how far they agree on the posts that both scored."""
    return agreement(jobs.latest_post_scores(spark, data_dir))


def daily_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment per asset and model, from stored summaries of each 4-hour bar."""
    t = Tables(spark, data_dir)
    path = new_location(spark, "sentiment_summaries")
    SU.bar_summaries(t.post_store, S.latest_post_scores(t.post_scores, t.score_runs)).write.parquet(path)
    days = SU.period_sentiment(spark.read.parquet(path), utc_date(F.col("ts_open")).alias("day"))
    return days.select("asset", "day", "model_name", "post_count", "sentiment_mean", "sentiment_median", "authors")


def learn_word_valences(spark: SparkSession, data_dir: str, model_name: str = config.DEFAULT_MODEL) -> DataFrame:
    """Word valences learned from the posts that ``model_name`` has scored, written as a table."""
    t = Tables(spark, data_dir)
    posts = word_sets(t.post_store, S.latest_post_scores(t.post_scores, t.score_runs), model_name)
    return write_new_version(fitted_valences(posts), "learned_valences")[1]


def sentiment_bar_table(
    spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW, tables: Tables | None = None
) -> DataFrame:
    """All sentiment bars with counts, levels, velocities and dispersion, written as a table."""
    t = tables or Tables(spark, data_dir)
    bars = S.with_sentiment_velocity(jobs.sentiment_of_all_platforms(t, now))
    path, table = write_new_version(bars.select(*SENTIMENT_BARS.fieldNames()), "sentiment_bars")
    t.replace("sentiment_bars", path)
    return table


def full_quality_log(
    spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW, model_name: str = config.DEFAULT_MODEL
) -> DataFrame:
    """Findings of all checks, price and sentiment outliers included, merged into the written quality log."""
    t = Tables(spark, data_dir)
    outliers = Q.dq_zscore_outliers(t.bar_store, jobs.sentiment_of_all_platforms(t, now), model_name)
    findings = Q.bar_findings(t.bar_store).unionByName(outliers)
    return write_new_version(Q.upsert_quality_log(t.quality_log, findings, now), "quality_log")[1]


def full_research_run(
    spark: SparkSession, data_dir: str, now: int = SNAPSHOT_NOW, run_dir: str | None = None,
    model_name: str = config.DEFAULT_MODEL,
) -> DataFrame:
    """From landed records to the research panel, which is returned.

    Merges bars and the posts of all four sources, scores the posts that
    ``model_name`` has not scored, and writes scores, run, sentiment bars and
    panel. ``run_dir`` holds the run's ledger: call again with the same one to
    go on after a stop. The tables are published together at the end.
    """
    t = Tables(spark, data_dir)
    ledger = RunLedger(spark, run_dir or new_location(spark, "research_run"))

    def panel() -> None:
        rows = P.research_panel(t.bar_store, t.sentiment_bars, model_name, now)
        t.replace("panel_state", write_new_version(rows, "panel_state")[0])

    for stage, work in {
        "bars": lambda: jobs.ingest_bars_batch(spark, data_dir, now, tables=t),
        "submissions": lambda: jobs.ingest_submissions(spark, data_dir, now, tables=t),
        "comments": lambda: jobs.ingest_comments(spark, data_dir, now, tables=t),
        "archive_tweets": lambda: jobs.ingest_archive_tweets(spark, data_dir, now, tables=t),
        "recent_tweets": lambda: jobs.ingest_api_tweets(spark, data_dir, now, tables=t),
        "scores": lambda: jobs.score_posts_with_model(spark, data_dir, now, MODEL_RUN_ID, model_name, tables=t),
        "sentiment_bars": lambda: sentiment_bar_table(spark, data_dir, now, tables=t),
        "panel": panel,
    }.items():
        ledger.run(stage, t, work)
    ledger.publish(t)
    return read_parquet(spark, t.locations("panel_state"), "panel_state")
