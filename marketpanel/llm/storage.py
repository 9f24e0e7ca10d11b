"""Intermediate tables that several later steps read."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketpanel.sources.store import new_location


#: Most bytes of rows that a Python task gets at once, besides a single longer row.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of bounded size."""
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The files stay until the work folder is cleaned up.
    """
    path = new_location(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space of shuffles whose results are saved.

    Spark deletes the files of a shuffle after the JVM has collected the plan
    that made it. Many large steps in a row fill disks long before it does so
    by itself, so this asks for a collection.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
