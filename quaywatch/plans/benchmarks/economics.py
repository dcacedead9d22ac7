"""Benchmark costs per concurrency level, based on list price and on actual server charges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.joins import lookup_join
from quaywatch.plans.benchmarks.calls import (
    LEVEL_KEYS_BY_NAME,
    LEVEL_KEYS_BY_TYPE,
    SECONDS_PER_LEVEL,
)
from quaywatch.plans.benchmarks.latency import pivot_by_warehouse_type, speedup_ratio
from quaywatch.plans.costs.credits import BENCHMARK_TAG_PREFIX, get_distinct_charges
from quaywatch.sources.workspace import materialize

CREDIT_PRICE = 2.5
DAILY_VOLUME = 500_000

# Lower bounds for throughput and cost per thousand calls when used as ratio denominators.
_MIN_QPS = 0.1
_MIN_COST = 0.0001


@dataclass(frozen=True)
class Tariff:
    """Duration of each concurrency level and price per credit. Benchmark warehouses use one credit per hour."""

    duration_sec: float = SECONDS_PER_LEVEL
    credit_price: float = CREDIT_PRICE

    @property
    def level_cost(self) -> float:
        return self.credit_price * self.duration_sec / 3600

    def qps(self, count_col: str) -> Column:
        return F.col(count_col) / self.duration_sec

    def cost_per_query(self, count_col: str) -> Column:
        return self.level_cost / F.col(count_col)


def compute_level_costs(
    calls: DataFrame,
    cost_config: Tariff,
    daily_volume: int = DAILY_VOLUME,
    level_metrics: DataFrame | None = None,
) -> DataFrame:
    """Compute each level's cost per successful call, and the projected hours and cost to serve ``daily_volume``."""
    if level_metrics is None:
        aggregates = (
            F.count("*").alias("queries"),
            F.sum("latency_ms").alias("total_time_ms"),
        )
        level_totals = (
            calls.filter("success").groupBy(*LEVEL_KEYS_BY_TYPE).agg(*aggregates)
        )
    else:
        success_count = F.col("succeeded")
        level_totals = level_metrics.filter(success_count > 0).select(
            *LEVEL_KEYS_BY_TYPE, success_count.alias("queries"), "total_time_ms"
        )
    hours = daily_volume / cost_config.qps("queries") / 3600
    return level_totals.withColumns(
        {
            "qps": cost_config.qps("queries"),
            "cost_per_run": F.lit(cost_config.level_cost),
            "cost_per_query": cost_config.cost_per_query("queries"),
            "cost_per_1000_queries": cost_config.cost_per_query("queries") * 1000,
            "hours_for_daily_volume": hours,
            "daily_cost": hours * cost_config.credit_price,
            "over_24h": hours > 24,
        }
    )


def compare_at_peak_concurrency(
    calls: DataFrame, cost_config: Tariff, level_metrics: DataFrame | None = None
) -> DataFrame:
    """Compare the warehouse types at each run's highest concurrency level with a successful call.

    Comparison columns are null unless both types have successful calls at that level.
    """
    std_cost, int_cost = (
        cost_config.cost_per_query(count_col) * 1000
        for count_col in ("queries_std", "queries_int")
    )
    comparisons = {
        "extra_queries": F.col("queries_int") - F.col("queries_std"),
        "speedup_p50": speedup_ratio("p50"),
        "throughput_ratio": cost_config.qps("queries_int")
        / F.greatest(cost_config.qps("queries_std"), F.lit(_MIN_QPS)),
        "cost_ratio": std_cost / F.greatest(int_cost, F.lit(_MIN_COST)),
    }
    has_both_types = F.col("queries_std").isNotNull() & F.col("queries_int").isNotNull()
    successes = (
        calls.filter("success")
        if level_metrics is None
        else level_metrics.filter(F.col("succeeded") > 0)
    )
    peak_levels = successes.groupBy("run_id").agg(
        F.max("concurrency_level").alias("concurrency_level")
    )
    # Materialize the peak levels so that Spark knows their size and can filter out other levels' calls at the scan.
    peak_levels = materialize(peak_levels, "peak-levels")
    peak_calls = lookup_join(calls, peak_levels, peak_levels.columns, "left_semi")
    peak_metrics = (
        None
        if level_metrics is None
        else lookup_join(level_metrics, peak_levels, peak_levels.columns, "left_semi")
    )
    return pivot_by_warehouse_type(peak_calls, peak_metrics).select(
        "run_id",
        F.col("concurrency_level").alias("peak_level"),
        F.zeroifnull("queries_std").alias("std_queries"),
        F.zeroifnull("queries_int").alias("int_queries"),
        F.col("p50_std").alias("std_p50_ms"),
        F.col("p95_std").alias("std_p95_ms"),
        F.col("p50_int").alias("int_p50_ms"),
        *(
            F.when(has_both_types, comparison).alias(name)
            for name, comparison in comparisons.items()
        ),
    )


def compare_client_server_metrics(
    calls: DataFrame,
    history: DataFrame,
    attribution: DataFrame,
    credit_price: float = CREDIT_PRICE,
) -> DataFrame:
    """Join each concurrency level's client latency to the server-side timings and charges by query tag."""
    is_benchmark = F.col("query_tag").startswith(BENCHMARK_TAG_PREFIX)
    query_tag = F.concat(
        F.lit(BENCHMARK_TAG_PREFIX),
        F.concat_ws("_", "warehouse_name", "concurrency_level", "run_id"),
    )
    client_metrics = calls.groupBy(*LEVEL_KEYS_BY_NAME).agg(
        query_tag.alias("query_tag"),
        F.count("*").alias("client_calls"),
        F.avg("latency_ms").alias("avg_client_ms"),
    )
    server_metrics = (
        history.filter(is_benchmark)
        .groupBy("query_tag")
        .agg(
            F.count("*").alias("server_queries"),
            F.avg("total_elapsed_time").alias("avg_server_ms"),
        )
    )
    credits_by_tag = (
        get_distinct_charges(attribution.filter(is_benchmark), "query_tag")
        .groupBy("query_tag")
        .agg(
            F.sum("credits_attributed_compute")
            .cast("double")
            .alias("attributed_credits")
        )
    )
    return (
        client_metrics.join(server_metrics, "query_tag", "left")
        .join(credits_by_tag, "query_tag", "left")
        .select(
            *client_metrics.columns,
            F.zeroifnull("server_queries").alias("server_queries"),
            "avg_server_ms",
            "attributed_credits",
            (F.col("attributed_credits") * credit_price).alias("cost_usd"),
        )
    )
