"""Bars as a stream: landed bar records merged into the bar table.

There is no cursor: a late bar is merged like any other, and per key the
record with the largest ``arrival_seq`` wins whatever batch it arrives in.
The table is stored by day. Each micro-batch writes the days it touches anew
and then the list of current day folders, so it costs what these days hold,
not what the table does. Readers see the table as of the last complete list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions import first_per_key
from marketpanel.operators.bars import BAR_COLUMNS, normalize_bars, quarantined_bars
from marketpanel.schemas import BAR_FEED, BAR_KEY, BARS
from marketpanel.sources.days import merge_days, read_days, write_days
from marketpanel.streaming.tables import (
    START, complete_batches, current_days, list_days, new_attempt, run_available, write_batch,
)

# Stored bars and the arrival of the record they come from; none for the starting table.
ROWS_SCHEMA = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in BARS)}, arrival_seq long"


def _newest(bars: DataFrame) -> DataFrame:
    return first_per_key(bars, BAR_KEY, [F.col("arrival_seq").desc_nulls_last()])


def start_bar_table(store: DataFrame, path: str) -> None:
    """Write ``store`` as the table that the stream starts from, unless an earlier start did."""
    spark = store.sparkSession
    if START not in complete_batches(spark, f"{path}/lists"):
        rows = store.select(*BAR_COLUMNS, F.lit(None).cast("long").alias("arrival_seq"))
        list_days(spark, path, write_days(rows, new_attempt(path, START), "bar_store"), START)


def merge_bar_batch(batch: DataFrame, batch_id: int, path: str, quarantine_path: str) -> None:
    """Merge one micro-batch of landed bar records into the bar table at ``path``."""
    write_batch(quarantined_bars(batch), quarantine_path, batch_id)
    records = _newest(normalize_bars(batch, F.col("fetched_at")).select(*BAR_COLUMNS, "arrival_seq"))
    days = merge_days(
        current_days(batch.sparkSession, path, batch_id), records,
        lambda stored, new: _newest(stored.unionByName(new)), new_attempt(path, batch_id), "bar_store", ROWS_SCHEMA,
    )
    list_days(batch.sparkSession, path, days, batch_id)


def stream_bars(
    spark: SparkSession, store: DataFrame, landed_dir: str, table_path: str, checkpoint: str,
    quarantine_path: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the bar stream over every landed file available now and return the
    bar table, which starts as ``store``. A restart resumes from the checkpoint
    without repeating or losing a record."""
    start_bar_table(store, table_path)
    reader = spark.readStream.schema(BAR_FEED).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landed_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_bar_batch(df, batch_id, table_path, quarantine_path)
    )
    run_available(writer, checkpoint)
    return bar_table(spark, table_path)


def bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The bar table as of the last complete micro-batch."""
    return read_days(spark, current_days(spark, path).values(), ROWS_SCHEMA).select(*BAR_COLUMNS)
