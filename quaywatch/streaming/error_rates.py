"""Daily error snapshots from a stream of statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quaywatch.functions.dates import to_calendar_date
from quaywatch.operators.merges import find_new_rows
from quaywatch.plans.regression.error_rates import (
    SNAPSHOT_HOUR,
    SNAPSHOT_KEY,
    build_snapshots,
    compute_daily_rates,
)
from quaywatch.sources.schemas import SNAPSHOTS
from quaywatch.sources.store import Store
from quaywatch.sources.workspace import cached


def _snapshot_cutoff(day: Column) -> Column:
    return F.timestamp_add("HOUR", F.lit(24 + SNAPSHOT_HOUR), day.cast("timestamp_ntz"))


def create_snapshot_writer(statements: DataFrame, store: Store) -> DataStreamWriter:
    """Create a writer that appends each day's snapshot once, when a statement arrives after 06:00 the next day.

    Only statements that arrive by that cutoff are counted. Days are grouped by start time but finalized by arrival
    time, which a single-column watermark cannot express. A watermark also lags by one micro-batch, so the rows it
    drops depend on batch boundaries. The stream therefore keeps one state row per calendar day and finalizes days
    based on the latest arrival time.
    """
    is_on_time = F.col("visible_at") <= _snapshot_cutoff(to_calendar_date("start_time"))
    # Late statements still advance the latest arrival time, so keep them in a group with a null date.
    masked_statements = statements.withColumn(
        "start_time", F.when(is_on_time, F.col("start_time"))
    )
    daily_rates = compute_daily_rates(
        masked_statements, F.max("visible_at").alias("last_arrival")
    )

    def append_finalized_days(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        finalized_days = (
            batch_df.withColumn(
                "last_arrival",
                F.max("last_arrival").over(Window.partitionBy("bundle_id")),
            )
            .withColumn("created_at", _snapshot_cutoff(F.col("snapshot_date")))
            .filter(F.col("last_arrival") > F.col("created_at"))
            .drop("last_arrival")
        )
        stored_snapshots = store.read(SNAPSHOTS)
        with cached(
            find_new_rows(stored_snapshots, finalized_days, SNAPSHOT_KEY)
        ) as new_days:
            if new_days.count():
                store.append(SNAPSHOTS, build_snapshots(new_days, stored_snapshots))

    return daily_rates.writeStream.outputMode("complete").foreachBatch(
        append_finalized_days
    )
