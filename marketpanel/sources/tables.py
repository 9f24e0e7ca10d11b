"""Reading the stored tables and landed records of one data directory.

A data directory holds one Parquet dataset per table (``<name>.parquet``, a
file or a folder). Every read applies the table's explicit schema, so column
pruning and filter pushdown reach the Parquet scan and no schema is inferred.
Jobs that produce a new version of a table register its location with
:meth:`Tables.replace`, so later stages read the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths: list[str] | str, name: str) -> DataFrame:
    """Read one or more Parquet locations of a known table with its schema."""
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        return spark.createDataFrame([], TABLES[name])
    # A folder stored by day adds the day as a column, which isn't the table's own.
    return spark.read.schema(TABLES[name]).parquet(*paths).select(*TABLES[name].fieldNames())


class Tables:
    """The tables of a data directory, with optional newer versions of some."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._locations: dict[str, list[str]] = {}

    def locations(self, name: str) -> list[str]:
        return self._locations.get(name, [table_path(self.data_dir, name)])

    def replace(self, name: str, paths: list[str] | str) -> None:
        """Point later reads of ``name`` at a newer version of the table."""
        self._locations[name] = [paths] if isinstance(paths, str) else list(paths)

    def replaced(self) -> dict[str, list[str]]:
        """Where the newer versions are, for each table that has one."""
        return {name: list(paths) for name, paths in self._locations.items()}

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.locations(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
