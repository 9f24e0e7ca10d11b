"""Creating the stored tables and the three named views in a session catalog.

``create_tables`` registers the seven stored tables as Parquet tables at
``<root>/<name>`` (creating empty ones where nothing exists yet) and the views
``v_latest_ohlcv``, ``v_clean_panel`` and ``v_coverage_summary`` as temporary
views over them. Running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.bars import latest_bars
from marketpanel.operators.reports import clean_panel, coverage_summary
from marketpanel.schemas import BARS, PANEL, POST_SCORES, POSTS, QUALITY_LOG, SCORE_RUNS
from marketpanel.streaming.tables import path_exists


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


SENTIMENT_BARS_DDL = (
    "asset STRING, ts_open BIGINT, platform STRING, model_name STRING, post_count BIGINT, "
    "weighted_post_count DOUBLE, sentiment_mean DOUBLE, sentiment_median DOUBLE, sentiment_std DOUBLE, "
    "sentiment_weighted DOUBLE, sentiment_velocity_1 DOUBLE, sentiment_velocity_3 DOUBLE, "
    "sentiment_velocity_6 DOUBLE, sentiment_accel_1 DOUBLE, bull_ratio DOUBLE, bear_ratio DOUBLE, "
    "controversy_score DOUBLE, computed_at BIGINT"
)

# Stored table name -> column definitions.
STORED_TABLES: dict[str, str] = {
    "ohlcv_raw": _ddl(BARS),
    "social_posts_raw": _ddl(POSTS),
    "scoring_runs": _ddl(SCORE_RUNS),
    "post_sentiment": _ddl(POST_SCORES),
    "sentiment_bars": SENTIMENT_BARS_DDL,
    "research_panel": _ddl(PANEL),
    "data_quality_log": _ddl(QUALITY_LOG),
}


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create (if absent) the stored tables under ``root`` and the three views;
    return the catalog's listing of the tables and views."""
    root = root.rstrip("/")
    for name, ddl in STORED_TABLES.items():
        location = f"{root}/{name}"
        if not path_exists(spark, location):
            spark.createDataFrame([], ddl).write.parquet(location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    latest_bars(spark.table("ohlcv_raw")).createOrReplaceTempView("v_latest_ohlcv")
    clean_panel(spark.table("research_panel")).createOrReplaceTempView("v_clean_panel")
    coverage_summary(spark.table("research_panel")).createOrReplaceTempView("v_coverage_summary")
    return spark.sql("SHOW TABLES")


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a created table or view."""
    return spark.sql(f"DESCRIBE TABLE {name}")
