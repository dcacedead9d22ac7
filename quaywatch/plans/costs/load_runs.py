"""Timing reports on tagged bulk loads."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.functions.numbers import (
    to_fraction,
    divide_half_up,
    seconds,
    sum_as_decimal,
)
from quaywatch.functions.sizes import credits_per_hour, size_rank
from quaywatch.functions.text import like_with_pushdown
from quaywatch.operators.ranking import top_k

LOAD_TAG = "LOAD_TEST_%"
CREDIT_PRICE = 3.0
MS_PER_HOUR = 3_600_000

# Maps each output column (seconds) to its source column in the query history (milliseconds).
_PHASES = {
    "elapsed_sec": "total_elapsed_time",
    "exec_sec": "execution_time",
    "compile_sec": "compilation_time",
    "queued_sec": "queued_overload_time",
    "list_files_sec": "list_external_file_time",
}


def extract_load_timings(history: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Return the COPY statements tagged as load tests, including failed ones, optionally filtered by warehouse."""
    runs = history.filter(
        (F.col("query_type") == "COPY")
        & like_with_pushdown(F.col("query_tag"), LOAD_TAG)
    ).drop("query_text")
    return (
        runs if warehouse is None else runs.filter(F.col("warehouse_name") == warehouse)
    )


def summarize_by_size(
    timings: DataFrame, credit_price: float = CREDIT_PRICE
) -> DataFrame:
    """Summarize load times per warehouse, tag and size, with estimated average credits and dollar cost per load."""
    hourly_rate = credits_per_hour(F.col("warehouse_size"))
    total_elapsed_ms = sum_as_decimal(F.col("total_elapsed_time"))
    timed_run_count = F.count("total_elapsed_time")
    return timings.groupBy("warehouse_name", "query_tag", "warehouse_size").agg(
        size_rank(F.col("warehouse_size")).alias("size_rank"),
        F.count("*").alias("runs"),
        divide_half_up(
            sum_as_decimal(F.col("execution_time")), F.count("execution_time") * 1000, 2
        ).alias("avg_exec_sec"),
        seconds(F.min("execution_time")).alias("min_exec_sec"),
        seconds(F.max("execution_time")).alias("max_exec_sec"),
        divide_half_up(total_elapsed_ms, timed_run_count * 1000, 2).alias(
            "avg_elapsed_sec"
        ),
        hourly_rate.alias("credits_per_hour"),
        divide_half_up(
            total_elapsed_ms * hourly_rate, timed_run_count * MS_PER_HOUR, 4
        ).alias("avg_credits_per_load"),
        divide_half_up(
            total_elapsed_ms * hourly_rate,
            timed_run_count * MS_PER_HOUR,
            4,
            to_fraction(credit_price),
        ).alias("avg_cost_usd"),
    )


def get_phase_timings(timings: DataFrame) -> DataFrame:
    """Return each load's duration broken down by phase, in seconds."""
    return timings.select(
        "query_id",
        "warehouse_name",
        "query_tag",
        "warehouse_size",
        size_rank(F.col("warehouse_size")).alias("size_rank"),
        "start_time",
        "rows_inserted",
        *(
            seconds(source_col).alias(output_col)
            for output_col, source_col in _PHASES.items()
        ),
    )


def started_within(lookback: timedelta, now: datetime) -> Column:
    """Check whether ``start_time`` is in the half-open interval ``[now - lookback, now)``."""
    return (F.col("start_time") >= timestamp_ntz_lit(now - lookback)) & (
        F.col("start_time") < timestamp_ntz_lit(now)
    )


def _get_top_loads(
    timings: DataFrame, order_col: str, k: int, *extra_cols: str
) -> DataFrame:
    return top_k(timings, [F.desc_nulls_last(order_col), "query_id"], k).select(
        "query_id",
        "rank_no",
        "warehouse_name",
        "warehouse_size",
        "query_tag",
        *extra_cols,
        seconds("execution_time").alias("exec_sec"),
        seconds("total_elapsed_time").alias("elapsed_sec"),
        F.round("credits_used_cloud_services", 6).cast("double").alias("cs_credits"),
    )


def get_costliest_loads(
    timings: DataFrame, now: datetime, hours: int, k: int
) -> DataFrame:
    """Return the top ``k`` loads by cloud-services credits used in the last ``hours`` hours."""
    return _get_top_loads(
        timings.filter(started_within(timedelta(hours=hours), now)),
        "credits_used_cloud_services",
        k,
    )


def get_latest_loads(timings: DataFrame, now: datetime, days: int, k: int) -> DataFrame:
    """Return the ``k`` most recent loads that are at most ``days`` days old."""
    recent_loads = timings.filter(
        F.col("start_time") >= timestamp_ntz_lit(now - timedelta(days=days))
    )
    return _get_top_loads(recent_loads, "start_time", k, "rows_inserted", "start_time")
