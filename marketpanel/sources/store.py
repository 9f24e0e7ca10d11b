"""Writing table versions and appended parts to shared storage.

Parquet has no in-place update, so a merge writes the merged table to a fresh
location and an insert-only table grows by appended part folders. Nothing here
overwrites a path that a query reads. All locations live under the folder the
session names in ``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketpanel.sources.tables import read_parquet


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). If neither is set, a folder below the SQL warehouse is set as the
    checkpoint folder, since the warehouse is where the cluster keeps tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_marketpanel_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, for one written table or part."""
    return f"{work_dir(spark)}/marketpanel/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it lies."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if there is no such folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(p)] if files.exists(p) else []


# Order of rows within each written file, per table. Sorting within partitions
# needs no shuffle; it clusters row groups so that Parquet min/max statistics
# let filters on these columns (such as the panel's exchange and interval)
# skip row groups. Directory partitioning is avoided because it would turn
# empty-string values into NULL.
CLUSTER_BY: dict[str, tuple[str, ...]] = {
    "bar_store": ("exchange", "interval", "asset", "ts_open"),
    "panel_state": ("asset", "ts_open"),
    "quality_log": ("asset", "ts_open"),
    "sentiment_bars": ("model_name", "platform", "asset", "ts_open"),
}


def write_table(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from it.

    Reading back cuts the lineage: later stages scan the written files instead
    of recomputing the plan, and a lost executor only costs the files' reread.
    """
    if table in CLUSTER_BY:
        df = df.sortWithinPartitions(*CLUSTER_BY[table])
    df.write.mode(mode).parquet(path)
    return read_parquet(df.sparkSession, path, table)


def write_new_version(df: DataFrame, table: str) -> tuple[str, DataFrame]:
    """Write a new version of ``table`` to a fresh location."""
    path = new_location(df.sparkSession, table)
    return path, write_table(df, path, table)
