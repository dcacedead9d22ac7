"""Entry points for the cost reports on query history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quaywatch.defaults import NOW
from quaywatch.plans.costs import activity, credits, load_runs, sizing
from quaywatch.plans.costs.load_runs import CREDIT_PRICE
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table

TIMINGS_TABLE = "load_timings"


def _read_timings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read the timings saved by :func:`load_sizing_report`, or extract them from query history if no store is given."""
    if store_dir:
        return Store(spark, store_dir).read(TIMINGS_TABLE)
    return load_runs.extract_load_timings(read_table(spark, data_dir, "query_history"))


def load_sizing_report(
    spark: SparkSession,
    data_dir: str,
    credit_price: float = CREDIT_PRICE,
    warehouse: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the duration, estimated credits and cost of tagged loads across warehouse sizes.

    The load runs are saved to the ``load_timings`` table. Reports given the same ``store_dir`` read that table
    instead of rescanning the query history.
    """
    timings = load_runs.extract_load_timings(
        read_table(spark, data_dir, "query_history"), warehouse
    )
    return load_runs.summarize_by_size(
        Store(spark, store_dir).replace(TIMINGS_TABLE, timings), credit_price
    )


def load_run_detail(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every tagged load with its execution, compilation, queueing and file listing times in seconds."""
    return load_runs.get_phase_timings(_read_timings(spark, data_dir, store_dir))


def right_size_warehouses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recommend a size for each load warehouse and show where scaling up has diminishing returns."""
    return sizing.compare_sizes(_read_timings(spark, data_dir, store_dir))


def load_scaling_fit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit the change in load time per doubling of warehouse size, and predict the time at X-Small and X-Large."""
    return sizing.fit_scaling_curve(_read_timings(spark, data_dir, store_dir))


def recent_load_credits(
    spark: SparkSession, data_dir: str, now: datetime = NOW, hours: int = 1, k: int = 20
) -> DataFrame:
    """Find the recent tagged loads that used the most cloud-services credits."""
    return load_runs.get_costliest_loads(_read_timings(spark, data_dir), now, hours, k)


def latest_loads(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 30, k: int = 20
) -> DataFrame:
    """List the most recent tagged loads for an audit."""
    return load_runs.get_latest_loads(_read_timings(spark, data_dir), now, days, k)


def attributed_load_credits(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    days: int = 7,
    credit_price: float = CREDIT_PRICE,
) -> DataFrame:
    """Report the compute credits and dollar cost actually charged for recent tagged loads."""
    attribution = read_table(spark, data_dir, "query_attribution")
    return credits.summarize_load_credits(
        attribution, now - timedelta(days=days), credit_price
    )


def estimated_vs_attributed(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 7
) -> DataFrame:
    """Check the credit estimates of recent tagged loads against the credits charged."""
    attribution = read_table(spark, data_dir, "query_attribution")
    return credits.compare_credit_estimates(
        _read_timings(spark, data_dir), attribution, now - timedelta(days=days)
    )


def cloud_services_by_type(
    spark: SparkSession, data_dir: str, now: datetime = NOW, hours: int = 1, k: int = 10
) -> DataFrame:
    """Find the statement types that recently used the most cloud-services credits."""
    return credits.get_top_statement_types(
        read_table(spark, data_dir, "query_history"), now, hours, k
    )


def benchmark_tag_rollup(
    spark: SparkSession, data_dir: str, now: datetime = NOW, hours: int = 4
) -> DataFrame:
    """Report server-side statement counts and timings for recent benchmark runs, including warm-ups."""
    return credits.summarize_benchmark_statements(
        read_table(spark, data_dir, "query_history"), now - timedelta(hours=hours)
    )


def billable_cloud_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate daily cloud-services credits above the free allowance of 10% of that day's compute credits."""
    history, attribution = (
        read_table(spark, data_dir, name)
        for name in ("query_history", "query_attribution")
    )
    return credits.compute_daily_billable_credits(history, attribution)


def warehouse_uptime_billing(
    spark: SparkSession,
    data_dir: str,
    credit_price: float = CREDIT_PRICE,
    auto_suspend_sec: int = activity.AUTO_SUSPEND_SEC,
) -> DataFrame:
    """Compute each warehouse's uptime periods, idle time and cost under auto-resume and auto-suspend."""
    return activity.compute_uptime_periods(
        read_table(spark, data_dir, "query_history"), credit_price, auto_suspend_sec
    )


def load_query_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the warehouses that mix loads with queries, and show whether their queries queue more during loads."""
    return activity.measure_load_contention(
        read_table(spark, data_dir, "query_history")
    )
