"""Actual credit charges: compute credits per tagged load, and cloud-services credits per statement type and day."""

from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import to_calendar_date, timestamp_ntz_lit
from quaywatch.functions.numbers import to_fraction, divide_half_up
from quaywatch.functions.sizes import credits_per_hour, tag_size_rank
from quaywatch.functions.text import like_with_pushdown
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import top_k
from quaywatch.plans.costs.load_runs import (
    CREDIT_PRICE,
    LOAD_TAG,
    MS_PER_HOUR,
    started_within,
)

BENCHMARK_TAG_PREFIX = "IT_BENCH_"

# Cloud services are free up to this share of the day's compute credits.
FREE_CLOUD_SERVICES_SHARE = Decimal("0.1")

_UNITS_PER_CREDIT = 10**9
_LOAD_KEYS = ["query_tag", "warehouse_name"]


def get_distinct_charges(attribution: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each statement's compute credits and ``columns``, deduplicating rows repeated by overlapping exports."""
    return attribution.select(
        "query_id", "credits_attributed_compute", *columns
    ).distinct()


def _get_load_charges(attribution: DataFrame, since: datetime) -> DataFrame:
    is_recent_load = like_with_pushdown(F.col("query_tag"), LOAD_TAG) & (
        F.col("start_time") >= timestamp_ntz_lit(since)
    )
    return get_distinct_charges(attribution.filter(is_recent_load), *_LOAD_KEYS)


def summarize_load_credits(
    attribution: DataFrame, since: datetime, credit_price: float = CREDIT_PRICE
) -> DataFrame:
    """Aggregate loads by tag and warehouse into total and average compute credits and average cost in dollars."""
    total_units = F.sum("credits_attributed_compute") * _UNITS_PER_CREDIT
    charge_count = F.count("credits_attributed_compute")
    credits_per_unit = Fraction(1, _UNITS_PER_CREDIT)
    return (
        _get_load_charges(attribution, since)
        .groupBy(*_LOAD_KEYS)
        .agg(
            tag_size_rank(F.col("query_tag")).alias("size_rank"),
            F.count("*").alias("runs"),
            divide_half_up(total_units, 1, 6, credits_per_unit).alias("total_credits"),
            divide_half_up(total_units, charge_count, 6, credits_per_unit).alias(
                "avg_credits_per_load"
            ),
            divide_half_up(
                total_units,
                charge_count,
                4,
                credits_per_unit * to_fraction(credit_price),
            ).alias("avg_cost_usd"),
        )
    )


def compare_credit_estimates(
    timings: DataFrame, attribution: DataFrame, since: datetime
) -> DataFrame:
    """Compare average credits per load estimated from elapsed time with those charged, including their ratio."""
    avg_estimated_credits = (
        F.avg(credits_per_hour(F.col("warehouse_size")) * F.col("total_elapsed_time"))
        / MS_PER_HOUR
    )
    estimated = (
        timings.filter(F.col("start_time") >= timestamp_ntz_lit(since))
        .groupBy(*_LOAD_KEYS)
        .agg(
            F.count("*").alias("runs"), avg_estimated_credits.alias("estimated_credits")
        )
    )
    attributed = (
        _get_load_charges(attribution, since)
        .groupBy(*_LOAD_KEYS)
        .agg(
            F.avg(F.col("credits_attributed_compute").cast("double")).alias(
                "attributed_credits"
            )
        )
    )
    return lookup_join(estimated, attributed, _LOAD_KEYS).withColumn(
        "ratio", F.try_divide("attributed_credits", "estimated_credits")
    )


def get_top_statement_types(
    history: DataFrame, now: datetime, hours: int, k: int
) -> DataFrame:
    """Return the top ``k`` statement types by cloud-services credits used in the last ``hours`` hours."""
    cs_credits = F.col("credits_used_cloud_services")
    usage_by_type = (
        history.filter(started_within(timedelta(hours=hours), now) & (cs_credits > 0))
        .groupBy("query_type")
        .agg(
            F.count("*").alias("num_queries"),
            F.round(F.sum(cs_credits), 4).cast("double").alias("total_cs_credits"),
        )
    )
    return top_k(
        usage_by_type, [F.desc("total_cs_credits"), F.asc_nulls_last("query_type")], k
    ).select("rank_no", *usage_by_type.columns)


def summarize_benchmark_statements(history: DataFrame, after: datetime) -> DataFrame:
    """Compute the count and average elapsed time of benchmark statements per tag and warehouse."""
    return (
        history.filter(
            like_with_pushdown(F.col("query_tag"), f"{BENCHMARK_TAG_PREFIX}%")
            & (F.col("start_time") > timestamp_ntz_lit(after))
        )
        .groupBy("query_tag", "warehouse_name")
        .agg(
            F.count("*").alias("query_count"),
            F.avg("total_elapsed_time").alias("avg_elapsed_ms"),
        )
    )


def compute_daily_billable_credits(
    history: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Return daily cloud-services and compute credits, and the cloud-services credits above the free allowance."""
    usage_date = to_calendar_date("start_time").alias("usage_date")
    services_usage = history.select(
        usage_date, F.col("credits_used_cloud_services").alias("cs_credits")
    )
    compute_usage = get_distinct_charges(attribution, usage_date).withColumnRenamed(
        "credits_attributed_compute", "compute_credits"
    )
    services_total, compute_total = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("cs_credits", "compute_credits")
    )
    metrics = {
        "cs_credits": services_total,
        "compute_credits": compute_total,
        "billable_credits": F.greatest(
            services_total - compute_total * FREE_CLOUD_SERVICES_SHARE, F.lit(0)
        ),
    }
    return (
        services_usage.unionByName(compute_usage, allowMissingColumns=True)
        .groupBy("usage_date")
        .agg(
            *(
                metric.cast("decimal(30,10)").alias(name)
                for name, metric in metrics.items()
            )
        )
    )
