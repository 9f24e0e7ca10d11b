"""Table constraints that Parquet does not enforce: defaults, NOT NULL, keys.

``conform_rows`` fills the defaults of a stored table's omitted columns and
names each row's violation: ``not_null`` when a required column is NULL, else
``duplicate_key`` when another row without a NULL violation has the same key.
``split_conformed`` separates rows to write from rows to set aside. The key
count is a window over the key, so a repeated key costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.schemas import TABLES

# Required (NOT NULL) columns of the stored tables.
REQUIRED: dict[str, tuple[str, ...]] = {
    "bar_store": ("asset", "exchange", "interval", "ts_open", "ts_close", "open", "high", "low", "close",
                  "volume", "ingested_at"),
    "post_store": ("post_id", "platform", "post_ts", "text_body", "ingested_at"),
    "score_runs": ("run_id", "model_name", "started_at"),
    "post_scores": ("platform", "post_id", "run_id", "scored_at"),
    "panel_state": ("asset", "ts_open", "updated_at"),
    "quality_log": ("asset", "ts_open", "check_name", "severity", "logged_at"),
}

# Primary keys of the stored tables.
KEYS: dict[str, tuple[str, ...]] = {
    "bar_store": ("asset", "exchange", "interval", "ts_open"),
    "post_store": ("platform", "post_id"),
    "score_runs": ("run_id",),
    "post_scores": ("platform", "post_id", "run_id"),
    "panel_state": ("asset", "ts_open"),
    "quality_log": ("asset", "ts_open", "check_name"),
}

# Column defaults applied when a value is omitted.
DEFAULTS: dict[str, dict[str, object]] = {
    "post_store": {"upvotes": 0, "comments": 0, "shares": 0, "is_original": True},
    "panel_state": {"has_price": False, "has_sentiment": False},
}


def conform_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` in ``table``'s schema, defaults filled, with a ``violation``
    column. Columns missing from ``df`` are added as NULL (or their default)."""
    schema = TABLES[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]))
        cols.append(value.cast(field.dataType).alias(field.name))
    rows = df.select(*cols)
    missing = F.lit(False)
    for name in REQUIRED[table]:
        missing = missing | F.col(name).isNull()
    rows = rows.withColumn("_missing", missing)
    offered = F.count(F.when(~F.col("_missing"), 1)).over(Window.partitionBy(*KEYS[table]))
    violation = F.when(F.col("_missing"), F.lit("not_null")).when(offered > 1, F.lit("duplicate_key"))
    return rows.withColumn("violation", violation).drop("_missing")


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without a violation, rows with one)."""
    valid = conformed.filter(F.col("violation").isNull()).drop("violation")
    rejected = conformed.filter(F.col("violation").isNotNull())
    return valid, rejected
