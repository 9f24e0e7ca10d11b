"""The stored tables and views: creation, inserts, key rules and the coverage
view. The rows are made up for the tests."""

from __future__ import annotations

import os
from marketpanel.sources.catalog import STORED_TABLES, create_tables, describe
from marketpanel.schemas import PANEL


def _create(spark, scratch):
    return create_tables(spark, os.path.join(scratch, "tables"))


def test_creates_seven_tables_and_three_views_idempotently(spark, scratch):
    names = {r.tableName for r in _create(spark, scratch).collect()}
    assert set(STORED_TABLES) <= names
    assert {"v_latest_ohlcv", "v_clean_panel", "v_coverage_summary"} <= names
    again = {r.tableName for r in _create(spark, scratch).collect()}
    assert again == names


def test_panel_has_the_signal_columns(spark, scratch):
    _create(spark, scratch)
    cols = {r.col_name for r in describe(spark, "research_panel").collect()}
    signals = {
        "ret_1bar", "ret_3bar", "ret_6bar", "ret_12bar", "log_volume", "price_momentum_1",
        "price_momentum_6", "realized_vol_6", "bar_range", "sentiment_mean", "sentiment_velocity_1",
        "sentiment_velocity_3", "sentiment_velocity_6", "sentiment_accel_1", "bull_ratio", "bear_ratio",
        "controversy_score", "has_sentiment",
    }
    assert signals <= cols


def test_coverage_view_counts_flags_per_asset(spark, scratch):
    _create(spark, scratch)
    fields = PANEL.fieldNames()

    def row(asset, bar, price):
        values = dict.fromkeys(fields) | {
            "asset": asset, "ts_open": bar * 14400, "has_price": price, "has_sentiment": True, "sentiment_quality": "low"}
        return tuple(values[f] for f in fields)

    rows = [row("XLM", 1, True), row("XLM", 2, False), row("ADA", 2, True)]
    spark.createDataFrame(rows, PANEL).write.mode("append").insertInto("research_panel")
    create_tables(spark, os.path.join(scratch, "tables"))
    found = {r["asset"]: r["bars_complete"] for r in spark.table("v_coverage_summary").collect()}
    assert found == {"XLM": 1, "ADA": 1}
