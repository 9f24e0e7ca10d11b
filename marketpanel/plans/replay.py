"""Replaying landed bar deliveries as successive incremental runs, in one plan.

Each run (the records fetched in one clock hour) keeps only bars after its
series' cursor, the latest open time in the table when the run starts; a
series not yet stored takes bars from the 30 days before the run's time. The
runs look sequential, but a cursor only ever grows to the largest open time a
run offered, so the cursor of run r is a running maximum over earlier runs.
That makes the whole replay one set of window functions over
(series, run) summaries: no driver loop, one pass over the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import DAY_SECONDS, INCREMENTAL_FIRST_DAYS
from marketpanel.operators.bars import BAR_COLUMNS, normalize_bars
from marketpanel.schemas import BAR_KEY, SERIES_KEY

STORED_RUN = -1


def replay_incremental_runs(
    store: DataFrame, feed: DataFrame, run_seconds: int = 3600, first_days: int = INCREMENTAL_FIRST_DAYS
) -> DataFrame:
    """The bar table after every run of ``feed``, in order, starting from ``store``.

    A run's time is its largest ``fetched_at`` and stamps its bars'
    ``ingested_at``. Within a run the largest ``arrival_seq`` of a key wins and
    replaces the stored row. Bars re-delivered after their cursor passed them
    are lost, as in the runs themselves.
    """
    runs = feed.withColumn("run", F.floor(F.col("fetched_at") / run_seconds).cast("long"))
    run_time = runs.groupBy("run").agg(F.max("fetched_at").alias("run_now"))
    bars = normalize_bars(runs.join(run_time, "run"), F.col("run_now"), carry=("run", "run_now"))

    offered = bars.groupBy(*SERIES_KEY, "run", "run_now").agg(F.max("ts_open").alias("run_max"))
    stored = store.groupBy(*SERIES_KEY).agg(F.max("ts_open").alias("run_max")).select(
        *SERIES_KEY, F.lit(STORED_RUN).cast("long").alias("run"), F.lit(None).cast("long").alias("run_now"),
        "run_max",
    )
    first_window = F.col("run_now") - F.lit(first_days * DAY_SECONDS)
    opens = F.when(F.col("run") == STORED_RUN, F.lit(1)).when(F.col("run_max") >= first_window, 1).otherwise(0)
    w = Window.partitionBy(*SERIES_KEY).orderBy("run")
    established = F.max(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1
    summary = offered.unionByName(stored).withColumn(
        "_reach", F.when(established, F.col("run_max"))
    ).withColumn(
        "cursor", F.max("_reach").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).filter(F.col("run") != STORED_RUN).select(*SERIES_KEY, "run", "cursor")

    kept = bars.join(summary, [*SERIES_KEY, "run"], "inner").filter(
        F.when(F.col("cursor").isNull(), F.col("ts_open") >= F.col("run_now") - first_days * DAY_SECONDS)
        .otherwise(F.col("ts_open") > F.col("cursor"))
    )
    winners = (
        kept.withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(*BAR_KEY).orderBy(F.col("run").desc(), F.col("arrival_seq").desc())
            ),
        )
        .filter(F.col("_rank") == 1)
        .select(*BAR_COLUMNS)
    )
    return store.join(winners.select(*BAR_KEY), BAR_KEY, "left_anti").unionByName(winners)
