"""Operators switch strategy above a size threshold. With thresholds lowered, jobs must still match their reference SQL."""

from functools import partial

import pytest

from quaywatch.catalog import table_jobs
from quaywatch.plans.benchmarks import latency
from quaywatch.plans.detection import exposure
from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.plans.serving import lookups
from tests.support import assert_same_rows, query_duckdb


@pytest.fixture(autouse=True)
def low_bounds(monkeypatch):
    monkeypatch.setattr(
        lookups,
        "summarise_wanted",
        partial(lookups.summarise_wanted, max_broadcast_keys=0),
    )
    monkeypatch.setattr(
        latency, "exact_percentiles", partial(latency.exact_percentiles, max_sorted=50)
    )
    monkeypatch.setattr(
        exposure, "matching_rows", partial(exposure.matching_rows, max_inline=0)
    )


@pytest.mark.parametrize(
    "name",
    [
        "batch_point_lookup",
        "batch_portfolio_summary",
        "serve_mixed_workload",
        "benchmark_run_report",
        "latency_rank_percentiles",
        "run_detection",
        "stream_detection_counts",
    ],
)
def test_large_input_strategy_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        table_jobs()[name](spark, sample_dir),
        query_duckdb(sample_dir, load_portable_sql(name)),
    )
