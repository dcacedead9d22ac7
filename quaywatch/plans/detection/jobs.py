"""Detection job entry points. When ``store_dir`` is set, they use the tables that other jobs have written there."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW, USER
from quaywatch.operators.generation import TextGenerator
from quaywatch.operators.spreading import repartition_for_parsing
from quaywatch.plans.detection import execution, exposure, results, saved_queries
from quaywatch.plans.notices.jobs import active_bundle_status
from quaywatch.plans.regression.error_rates import get_nightly_run_times
from quaywatch.plans.review.board import get_urgent_notices
from quaywatch.plans.review.jobs import registry_view
from quaywatch.sources.schemas import DETECTION_QUERIES, DETECTION_RESULTS, REGISTRY
from quaywatch.sources.store import Store, read_current_table, open_store
from quaywatch.sources.tables import read_table


def _read_queries(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return read_current_table(spark, data_dir, DETECTION_QUERIES, store_dir)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")


def save_and_approve_queries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply save and approval events to the detection queries. A changed query requires reapproval.

    Returns the stored queries. Rejected saves are written to the ``rejected_events`` table.
    """
    store = open_store(spark, store_dir, data_dir, REGISTRY, DETECTION_QUERIES)
    saved_queries.apply_events(store, read_table(spark, data_dir, "notice_events"))
    return store.read(DETECTION_QUERIES).drop(
        "detection_id", "created_at", "updated_at"
    )


def rewrite_lookback(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite every saved query for lookback windows of 1, 7 and 30 days."""
    return saved_queries.build_runnable_queries(
        _read_queries(spark, data_dir, store_dir)
    )


def run_detection(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    user: str = USER,
    store_dir: str | None = None,
) -> DataFrame:
    """Run every saved pattern over the last 1, 7 or 30 days, log the run, and return each notice's result."""
    store = open_store(spark, store_dir, data_dir, DETECTION_QUERIES)
    run_results = results.record_run(
        store, _read_history(spark, data_dir), now, user, days
    )
    is_affected = F.col("affected_count") > 0
    return run_results.select(
        "bcr_id", "affected_count", is_affected.alias("affected"), "signal_summary"
    )


def detection_samples(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the latest 200 statements that match each notice's pattern."""
    return exposure.get_match_samples(
        _read_queries(spark, data_dir, store_dir),
        _read_history(spark, data_dir),
        now.date(),
        days,
    )


def blast_radius(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the percentage of statements affected by each notice over the last 1, 7 and 30 days."""
    return exposure.compute_affected_shares(
        _read_queries(spark, data_dir, store_dir),
        _read_history(spark, data_dir),
        now.date(),
    )


def detection_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log the results of manual runs and return the latest 20 per notice."""
    store = Store(spark, store_dir)
    results.record_saved_results(store, read_table(spark, data_dir, "notice_events"))
    return results.get_latest_saved_results(store.read(DETECTION_RESULTS))


def stored_detection_results(
    spark: SparkSession, store_dir: str, bcr_id: str | None = None
) -> DataFrame:
    """Return the latest 20 logged results per notice, scheduled or manual, optionally filtered to one notice."""
    stored_results = Store(spark, store_dir).read(DETECTION_RESULTS)
    return results.get_latest_results(
        stored_results.filter(F.col("bcr_id") == bcr_id) if bcr_id else stored_results
    ).drop("event_id")


def detection_run_log(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    nights: int = 3,
    user: str = "SCHEDULER",
    store_dir: str | None = None,
) -> DataFrame:
    """Log manual runs, backfill the recent 06:00 runs up to ``now``, and return each notice's latest results.

    Each run reads only the data available at its scheduled time. Runs that are already logged are skipped.
    """
    store = open_store(spark, store_dir, data_dir, DETECTION_QUERIES)
    results.record_saved_results(store, read_table(spark, data_dir, "notice_events"))
    for run_at in get_nightly_run_times(now, nights):
        results.backfill_scheduled_run(
            store, _read_history(spark, data_dir), run_at, user, days
        )
    return stored_detection_results(spark, store.root)


def exposure_priorities(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank each bundle's urgent, unreviewed notices by how many recent statements they affect."""
    today = now.date()
    urgent_notices = get_urgent_notices(
        active_bundle_status(spark, data_dir),
        registry_view(spark, data_dir, store_dir),
        today,
    )
    return exposure.rank_by_exposure(
        urgent_notices,
        _read_queries(spark, data_dir, store_dir),
        _read_history(spark, data_dir),
        today,
        days,
    )


def errors_around_enforcement(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the error rate of each notice's matching statements in the week before and the week after enforcement."""
    registry, queries = (
        read_current_table(spark, data_dir, name, store_dir)
        for name in (REGISTRY, DETECTION_QUERIES)
    )
    return exposure.compare_enforcement_error_rates(
        registry, queries, _read_history(spark, data_dir), now.date(), days
    )


def execute_detection_sql(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Execute each notice's saved SQL with the given lookback window and return its row count or error."""
    statements = saved_queries.build_runnable_queries(
        _read_queries(spark, data_dir, store_dir), [days]
    ).drop("rewritten")
    return execution.execute_statements(
        statements, repartition_for_parsing(_read_history(spark, data_dir)), now
    )


def repair_detection_sql(
    spark: SparkSession,
    data_dir: str,
    generator: TextGenerator,
    calls_per_task: int = 1,
    days: int = 7,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Use a language model to propose a repair for each failing saved query, then run the proposal to test it."""
    runs = execute_detection_sql(spark, data_dir, days, now, store_dir)
    return execution.propose_repairs(
        runs, _read_history(spark, data_dir), generator, now, calls_per_task
    )
