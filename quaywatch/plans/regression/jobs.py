"""Entry points for error-rate monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW
from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.plans.regression import error_rates
from quaywatch.plans.regression.error_rates import (
    ALERT_THRESHOLD_PCT,
    ANOMALY_DEVIATIONS,
    BASELINE_COLUMNS,
    BASELINE_SNAPSHOTS,
    SNAPSHOT_KEY,
)
from quaywatch.sources.schemas import SNAPSHOTS
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table


def stored_error_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the stored snapshots with their baselines and deltas, ordered by bundle and date."""
    return Store(spark, store_dir).read(SNAPSHOTS).orderBy(*SNAPSHOT_KEY)


def take_error_snapshots(
    spark: SparkSession, data_dir: str, run_at: datetime, store_dir: str | None = None
) -> DataFrame:
    """Run the snapshot job once, nightly or on demand, and return the stored rates."""
    store = Store(spark, store_dir)
    error_rates.take_snapshots(
        store, read_table(spark, data_dir, "query_history"), run_at
    )
    return stored_error_snapshots(spark, store.root).drop(*BASELINE_COLUMNS)


def stored_snapshot_baselines(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    nights: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Replay the latest 06:00 snapshot runs up to ``now`` in order and return the stored snapshots with baselines.

    Each run reads only the data visible at its scheduled time, so a backfill produces the same table as on-time runs.
    """
    store = Store(spark, store_dir)
    history = read_table(spark, data_dir, "query_history")
    for run_at in error_rates.get_nightly_run_times(now, nights):
        error_rates.take_snapshots(store, history, run_at)
    return stored_error_snapshots(spark, store.root)


def nightly_error_snapshots(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    nights: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Replay the latest 06:00 snapshot runs up to ``now`` in order and return the stored rates."""
    return stored_snapshot_baselines(spark, data_dir, now, nights, store_dir).drop(
        *BASELINE_COLUMNS
    )


def regression_monitor(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    deviations: float = ANOMALY_DEVIATIONS,
) -> DataFrame:
    """Return live daily error rates for the last 30 days, flagging anomalies and days above the threshold."""
    return error_rates.compute_live_rates(
        read_table(spark, data_dir, "query_history"),
        now.date(),
        threshold_pct,
        deviations,
    )


def error_rate_baseline(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    length: int = BASELINE_SNAPSHOTS,
) -> DataFrame:
    """Compare each complete day's error rate with the mean of the previous ``length`` daily rates (default seven)."""
    history = read_table(spark, data_dir, "query_history").filter(
        F.col("start_time") < timestamp_ntz_lit(now.date())
    )
    rates_with_baseline = error_rates.with_baseline(
        error_rates.compute_daily_rates(history), length
    )
    return rates_with_baseline.select(*SNAPSHOT_KEY, "error_rate", *BASELINE_COLUMNS)
