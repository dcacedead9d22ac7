"""Daily error rates: stored snapshots, anomaly detection and a rolling baseline.

Window functions here run over daily aggregates, which have one row per calendar day regardless of history size.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions.dates import to_calendar_date, timestamp_ntz_lit
from quaywatch.functions.numbers import (
    INTEGER_DECIMAL_TYPE,
    to_fraction,
    divide_half_up,
    divide_round_to_int,
)
from quaywatch.sources.schemas import SNAPSHOTS
from quaywatch.sources.store import Store
from quaywatch.sources.tables import get_schema

ACCOUNT_WIDE = "ACCOUNT_WIDE"
SNAPSHOT_KEY = ["bundle_id", "snapshot_date"]
SNAPSHOT_HOUR = 6
BASELINE_COLUMNS = ("baseline_error_rate", "delta_vs_baseline")

WINDOW_DAYS = 30
BASELINE_SNAPSHOTS = 7
ALERT_THRESHOLD_PCT = 2.0
ANOMALY_DEVIATIONS = 2.0

_RATE_DECIMALS = 4


def has_failed() -> Column:
    """Return a predicate for failed queries: any non-null error code counts, even an empty string."""
    return F.col("error_code").isNotNull()


def compute_daily_rates(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the query count, error count and error rate (%) for each date with queries. Supports streaming input."""
    total = F.count("*")
    errors = F.count_if(has_failed())
    daily_rates = history.groupBy(
        to_calendar_date("start_time").alias("snapshot_date")
    ).agg(
        total.alias("total_queries"),
        errors.alias("error_count"),
        divide_half_up(errors, total, _RATE_DECIMALS, 100).alias("error_rate"),
        *extra_aggs,
    )
    return daily_rates.select(F.lit(ACCOUNT_WIDE).alias("bundle_id"), "*")


def get_nightly_run_times(now: datetime, nights: int) -> list[datetime]:
    """Return the last ``nights`` scheduled run times up to ``now``, oldest first."""
    last_run = datetime.combine(
        (now - timedelta(hours=SNAPSHOT_HOUR)).date(), time(SNAPSHOT_HOUR)
    )
    return [last_run - timedelta(days=days_ago) for days_ago in reversed(range(nights))]


def build_snapshots(new_rates: DataFrame, stored: DataFrame) -> DataFrame:
    """Build snapshot rows for new dates, computing baselines over both the stored and the new daily rates."""
    all_rates = stored.unionByName(
        new_rates.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    return (
        with_baseline(all_rates.coalesce(1))
        .filter("is_new")
        .select(*get_schema(SNAPSHOTS).names)
    )


def take_snapshots(store: Store, history: DataFrame, run_at: datetime) -> None:
    """Append missing snapshots for the last 30 complete days, using the queries visible at ``run_at``.

    Stored snapshots are immutable, so history is read only from the earliest missing date, usually a single day.
    """
    stored = store.read(SNAPSHOTS)
    today = run_at.date()
    lookback_dates = {
        today - timedelta(days=days_ago) for days_ago in range(1, WINDOW_DAYS + 1)
    }
    in_lookback = (F.col("bundle_id") == ACCOUNT_WIDE) & F.col("snapshot_date").between(
        min(lookback_dates), max(lookback_dates)
    )
    missing_dates = lookback_dates - set(
        stored.filter(in_lookback).select(F.collect_set("snapshot_date")).first()[0]
    )
    if not missing_dates:
        return
    in_scan_range = (F.col("start_time") >= timestamp_ntz_lit(min(missing_dates))) & (
        F.col("start_time") < timestamp_ntz_lit(today)
    )
    daily_rates = compute_daily_rates(
        history.filter(
            in_scan_range & (F.col("visible_at") <= timestamp_ntz_lit(run_at))
        )
    )
    new_rates = daily_rates.filter(
        ~F.col("snapshot_date").isin(
            [day for day in lookback_dates - missing_dates if day > min(missing_dates)]
        )
    )
    store.append(
        SNAPSHOTS,
        build_snapshots(
            new_rates.withColumn("created_at", timestamp_ntz_lit(run_at)), stored
        ),
    )


def compute_live_rates(
    history: DataFrame,
    today: date,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    deviations: float = ANOMALY_DEVIATIONS,
) -> DataFrame:
    """Compute daily error rates for the last 30 days and today so far, flagging anomalies and threshold breaches.

    A day is an anomaly if its rate is more than ``deviations`` sample standard deviations above the mean. Both sides
    are squared and compared as integers, so floating-point error cannot flag a day exactly on the boundary.
    """
    recent = history.filter(
        F.col("start_time") >= timestamp_ntz_lit(today - timedelta(days=WINDOW_DAYS))
    )
    rate_basis_points = divide_round_to_int(
        F.col("error_count"), F.col("total_queries"), 100 * 100
    )
    daily_rates = compute_daily_rates(recent).withColumn("rate", rate_basis_points)
    rate = F.col("rate")
    period_window = Window.partitionBy("bundle_id")
    n, total, sum_squares = (
        agg.over(period_window).cast(INTEGER_DECIMAL_TYPE)
        for agg in (F.count(rate), F.sum(rate), F.sum(rate * rate))
    )
    scaled_deviation = n * rate - total
    z_threshold_sq = to_fraction(deviations) ** 2
    is_outlier = (
        scaled_deviation * scaled_deviation * (n - 1) * z_threshold_sq.denominator
        > n * (n * sum_squares - total * total) * z_threshold_sq.numerator
    )
    return daily_rates.select(
        F.col("snapshot_date").alias("query_date"),
        F.col("total_queries").alias("total"),
        F.col("error_count").alias("errors"),
        (rate / 100).alias("error_rate_pct"),
        ((scaled_deviation > 0) & is_outlier).alias("is_anomaly"),
        (rate / 100 > threshold_pct).alias("over_threshold"),
    )


def with_baseline(
    snapshots: DataFrame, window_size: int = BASELINE_SNAPSHOTS
) -> DataFrame:
    """Add a rolling baseline (the mean rate of up to ``window_size`` preceding snapshots) and the delta from it."""
    scale = 10**_RATE_DECIMALS
    rate = F.round(F.col("error_rate") * scale).cast("bigint")
    trailing_window = (
        Window.partitionBy("bundle_id")
        .orderBy("snapshot_date")
        .rowsBetween(-window_size, -1)
    )
    total, n = F.col("total"), F.col("n")
    with_totals = snapshots.withColumns(
        {
            "total": F.sum(rate).over(trailing_window),
            "n": F.count(rate).over(trailing_window),
        }
    )
    baseline_exprs = (
        divide_half_up(total, n * scale, 6),
        divide_half_up(rate * n - total, n * scale, 6),
    )
    return with_totals.withColumns(dict(zip(BASELINE_COLUMNS, baseline_exprs))).drop(
        "total", "n"
    )
