"""Entry points for publishing and analysing benchmark results.

Reports read from the first source provided: the CSV files in ``csv_dir``, the results published to ``store_dir``,
or the table in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators.spreading import repartition_for_writing
from quaywatch.plans.benchmarks import (
    calls,
    dashboard,
    economics,
    latency,
    outcomes,
    timeline,
)
from quaywatch.plans.benchmarks.calls import SECONDS_PER_LEVEL
from quaywatch.plans.benchmarks.economics import CREDIT_PRICE, DAILY_VOLUME, Tariff
from quaywatch.sources.csv_files import read_validated_csv, read_csv
from quaywatch.sources.stage import overwrite_stage, get_stage_folders
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table, get_schema
from quaywatch.sources.workspace import make_temp_path

RESULTS_TABLE = "benchmark_results"


def _read_calls(
    spark: SparkSession, data_dir: str, csv_dir: str | None, store_dir: str | None
) -> DataFrame:
    if csv_dir:
        return calls.normalize_records(
            read_validated_csv(
                spark, get_stage_folders(spark, csv_dir), get_schema(RESULTS_TABLE)
            )
        )
    if store_dir:
        return calls.normalize_records(Store(spark, store_dir).read(RESULTS_TABLE))
    return calls.normalize_records(read_table(spark, data_dir, RESULTS_TABLE))


def _read_calls_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    return calls.normalize_records(read_csv(spark, folder, get_schema(RESULTS_TABLE)))


def publish_benchmark_results(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage raw call records as CSV, append them to the results table, and return the table.

    The CSV is fully written before the append starts, so no measurements are lost if the append fails.
    """
    folder = overwrite_stage(
        repartition_for_writing(read_table(spark, data_dir, RESULTS_TABLE)),
        csv_dir,
        compression="none",
    )
    store = Store(spark, store_dir)
    store.append(RESULTS_TABLE, _read_calls_from_csv(spark, folder))
    return store.read(RESULTS_TABLE)


def build_benchmark_reports(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    query_type: str | None = None,
    duration_sec: float = SECONDS_PER_LEVEL,
    credit_price: float = CREDIT_PRICE,
    daily_volume: int = DAILY_VOLUME,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the call records, then build and store all dashboard reports from both the results table and the CSV.

    Returns row counts and control totals for reconciliation. The two sources match unless the table also contains
    earlier results.
    """
    store = Store(spark, store_dir)
    csv_dir = csv_dir or make_temp_path(spark, "stage")
    publish_benchmark_results(spark, data_dir, csv_dir, store.root)

    def store_source_reports(source: str, source_csv_dir: str | None) -> DataFrame:
        filtered_calls = calls.filter_calls(
            _read_calls(spark, data_dir, source_csv_dir, store.root), run_id, query_type
        )
        return dashboard.store_reports(
            store,
            source,
            filtered_calls,
            Tariff(duration_sec, credit_price),
            daily_volume,
        )

    return store_source_reports("table", None).union(
        store_source_reports("csv", csv_dir)
    )


def export_benchmark_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    query_type: str | None = None,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export one run's calls (the latest by default) as CSV to ``csv_dir``, then read them back and return them."""
    all_calls = _read_calls(spark, data_dir, None, store_dir)
    filtered_calls = calls.filter_calls(
        all_calls,
        calls.get_latest_run_id(all_calls) if run_id is None else run_id,
        query_type,
    )
    return _read_calls_from_csv(
        spark, overwrite_stage(filtered_calls, csv_dir, compression="none")
    )


def benchmark_run_report(
    spark: SparkSession,
    data_dir: str,
    duration_sec: float = SECONDS_PER_LEVEL,
    run_id: str | None = None,
    query_type: str | None = None,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Report latency percentiles, throughput and failure rate per run, warehouse type and concurrency level."""
    all_calls = _read_calls(spark, data_dir, csv_dir, store_dir)
    return latency.build_level_report(
        calls.filter_calls(all_calls, run_id, query_type), duration_sec
    )


def run_overview(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """List the runs with their outcomes and coverage, and flag the default run for reports."""
    return outcomes.summarize_runs(_read_calls(spark, data_dir, csv_dir, store_dir))


def latency_rank_percentiles(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute discrete (non-interpolated) latency percentiles and error counts per warehouse and concurrency level."""
    return latency.compute_discrete_percentiles(
        _read_calls(spark, data_dir, csv_dir, store_dir)
    )


def latency_by_query_type(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute latency percentiles per query type in long format, for charting against concurrency."""
    return latency.compute_long_form_percentiles(
        _read_calls(spark, data_dir, csv_dir, store_dir)
    )


def approx_latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.0001,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute approximate latency percentiles across all runs in a single pass."""
    return latency.compute_approx_percentiles(
        _read_calls(spark, data_dir, csv_dir, store_dir), rank_error
    )


def latency_speedup(
    spark: SparkSession,
    data_dir: str,
    query_type: str | None = None,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the speedup of the interactive warehouse over the standard warehouse at each concurrency level."""
    return latency.compute_speedups(
        calls.filter_calls(
            _read_calls(spark, data_dir, csv_dir, store_dir), query_type=query_type
        )
    )


def peak_comparison(
    spark: SparkSession,
    data_dir: str,
    duration_sec: float = SECONDS_PER_LEVEL,
    credit_price: float = CREDIT_PRICE,
    query_type: str | None = None,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare query count, latency, throughput and cost of both warehouse types at each run's peak concurrency."""
    filtered_calls = calls.filter_calls(
        _read_calls(spark, data_dir, csv_dir, store_dir), query_type=query_type
    )
    return economics.compare_at_peak_concurrency(
        filtered_calls, Tariff(duration_sec, credit_price)
    )


def cost_efficiency(
    spark: SparkSession,
    data_dir: str,
    duration_sec: float = SECONDS_PER_LEVEL,
    credit_price: float = CREDIT_PRICE,
    daily_volume: int = DAILY_VOLUME,
    query_type: str | None = None,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the cost per call at each concurrency level and project the hours and cost to serve ``daily_volume``."""
    filtered_calls = calls.filter_calls(
        _read_calls(spark, data_dir, csv_dir, store_dir), query_type=query_type
    )
    return economics.compute_level_costs(
        filtered_calls, Tariff(duration_sec, credit_price), daily_volume
    )


def benchmark_server_costs(
    spark: SparkSession,
    data_dir: str,
    credit_price: float = CREDIT_PRICE,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Report client latency, server-side timing and credits charged for each concurrency level."""
    history, attribution = (
        read_table(spark, data_dir, name)
        for name in ("query_history", "query_attribution")
    )
    all_calls = _read_calls(spark, data_dir, csv_dir, store_dir)
    return economics.compare_client_server_metrics(
        all_calls, history, attribution, credit_price
    )


def measured_concurrency(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Measure each level's actual duration and number of in-flight calls from the recorded call timings."""
    return timeline.measure_concurrency(
        _read_calls(spark, data_dir, csv_dir, store_dir)
    )


def failures_by_query_type(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Count failures per run, warehouse type and query type."""
    return outcomes.count_failures(_read_calls(spark, data_dir, csv_dir, store_dir))


def top_errors(
    spark: SparkSession,
    data_dir: str,
    k: int = outcomes.TOP_ERRORS,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """List the most frequent error messages of each run."""
    return outcomes.get_top_errors(_read_calls(spark, data_dir, csv_dir, store_dir), k)


def sla_breaches(
    spark: SparkSession,
    data_dir: str,
    limit_ms: float = outcomes.STATEMENT_LIMIT_MS,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Measure how often calls exceed the statement time limit at each concurrency level."""
    return outcomes.count_slow_calls(
        _read_calls(spark, data_dir, csv_dir, store_dir), limit_ms
    )
