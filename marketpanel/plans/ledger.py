"""A ledger of finished stages, so that a stopped run goes on where it was.

Each stage writes its tables to places of their own and then records where they
are. A record is one small table, complete or absent, so a stage that stopped
halfway left none and runs again. Readers take the tables of a run from its
last record, and see all of them or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.sources import Tables, path_exists

RECORD_SCHEMA = "table_name string, place int, location string"
PUBLISHED = "published"


class RunLedger:
    """The stages of one run, recorded in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _record(self, stage: str) -> str:
        return f"{self.path}/{stage}"

    def finished(self, stage: str) -> bool:
        return path_exists(self.spark, f"{self._record(stage)}/_SUCCESS")

    def run(self, stage: str, tables: Tables, work: Callable[[], object]) -> None:
        """Run ``work``, which points ``tables`` at what it writes, unless an earlier run finished it."""
        if not self.finished(stage):
            work()
            rows = [(name, i, where) for name, places in tables.replaced().items() for i, where in enumerate(places)]
            self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._record(stage))
        self._restore(stage, tables)

    def _restore(self, stage: str, tables: Tables) -> None:
        """Point ``tables`` at the locations that ``stage`` recorded, one row per written table part."""
        recorded: dict[str, list[str]] = {}
        for row in self.locations(stage).orderBy("table_name", "place").collect():
            recorded.setdefault(row["table_name"], []).append(row["location"])
        for name, places in recorded.items():
            tables.replace(name, places)

    def locations(self, stage: str = PUBLISHED) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self._record(stage))

    def publish(self, tables: Tables) -> None:
        """Make the run's tables visible to readers, all at once."""
        self.run(PUBLISHED, tables, lambda: None)

    def published(self, data_dir: str) -> Tables | None:
        """The run's tables, or None while the run isn't complete."""
        if not self.finished(PUBLISHED):
            return None
        tables = Tables(self.spark, data_dir)
        self._restore(PUBLISHED, tables)
        return tables

    def stages(self) -> DataFrame:
        """Finished stages with the tables known after each, for a look at a run's state."""
        return self.spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path).select(
            F.element_at(F.split(F.input_file_name(), "/"), -2).alias("stage"), "table_name", "location"
        )
