"""Helpers for the timed client call records that all benchmark reports are built from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.numbers import percent

STANDARD = "STANDARD"
INTERACTIVE = "INTERACTIVE"

# Values that mark a successful call in result files (case-insensitive).
SUCCESS_VALUES = ("true", "1", "yes")

SECONDS_PER_LEVEL = 120

LEVEL_KEYS_BY_TYPE = ["run_id", "warehouse_type", "concurrency_level"]
LEVEL_KEYS_BY_NAME = ["run_id", "warehouse_name", "concurrency_level"]

# Column holding the number of calls that each pre-aggregated row represents.
CALL_COUNT_COL = "calls"


def normalize_records(records: DataFrame) -> DataFrame:
    """Lowercase the column names and convert ``success`` to a non-null boolean."""
    calls = records.toDF(*(name.lower() for name in records.columns))
    is_success = F.lower(F.col("success").cast("string")).isin(*SUCCESS_VALUES)
    return calls.withColumn("success", F.coalesce(is_success, F.lit(False)))


def filter_calls(
    calls: DataFrame, run_id: str | Column | None = None, query_type: str | None = None
) -> DataFrame:
    """Filter calls by ``run_id`` and ``query_type``, each applied only if provided."""
    if run_id is not None:
        calls = calls.filter(F.col("run_id") == run_id)
    if query_type is not None:
        calls = calls.filter(F.col("query_type") == query_type)
    return calls


def get_default_run_id(calls: DataFrame) -> Column:
    """Return a scalar subquery for the maximum run ID, which reports show by default.

    IDs are random, so this is not necessarily the latest run.
    """
    return calls.select(F.max("run_id")).scalar()


def get_latest_run_id(calls: DataFrame) -> Column:
    """Return a scalar subquery for the ID of the run with the most recently started concurrency level."""
    return calls.select(F.max(F.struct("run_timestamp", "run_id"))["run_id"]).scalar()


def successful_latency() -> Column:
    """Return the latency for successful calls and null for failed calls."""
    return F.when(F.col("success"), F.col("latency_ms"))


def aggregate_calls(calls: DataFrame) -> DataFrame:
    """Count calls grouped by benchmark settings and outcome.

    Reports that take a weight column accept this result in place of raw calls, with ``CALL_COUNT_COL`` as the weight.
    """
    return calls.groupBy(
        *LEVEL_KEYS_BY_TYPE, "query_type", "benchmark_mode", "success"
    ).agg(F.count("*").alias(CALL_COUNT_COL))


def call_count(weight_col: str | None, condition: Column | None = None) -> Column:
    """Count all calls, or only those matching ``condition``, weighting each row by ``weight_col`` if provided."""
    if weight_col is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return F.zeroifnull(
        F.sum(weight_col if condition is None else F.when(condition, F.col(weight_col)))
    )


def outcome_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregate expressions for ``total``, ``succeeded``, ``failed`` and ``failure_rate_pct``."""
    total = call_count(weight_col)
    failed = call_count(weight_col, ~F.col("success"))
    return [
        total.alias("total"),
        (total - failed).alias("succeeded"),
        failed.alias("failed"),
        percent(failed, total).alias("failure_rate_pct"),
    ]
