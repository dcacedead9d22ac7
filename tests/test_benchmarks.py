from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from quaywatch.plans.benchmarks import dashboard, jobs, latency, timeline
from quaywatch.plans.benchmarks.calls import INTERACTIVE, STANDARD, normalize_records
from quaywatch.plans.benchmarks.economics import DAILY_VOLUME, Tariff
from quaywatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    table_rows,
    write_tables,
)


def call(
    latency_ms, success="True", run="r", side=STANDARD, level=10, **columns
) -> dict:
    return {
        "run_id": run,
        "run_timestamp": "2026-01-31T12:00:00",
        "warehouse_name": side[:3],
        "warehouse_type": side,
        "concurrency_level": level,
        "query_type": "POINT_LOOKUP",
        "latency_ms": float(latency_ms),
        "success": success,
        **columns,
    }


def test_publish_appends_and_parses_success_without_trimming(spark, tmp_path):
    success_cases = {
        "TRUE": True,
        "1": True,
        "Yes": True,
        " true": False,
        "1.0": False,
        "": False,
        None: False,
    }
    records = [
        call(1, raw_value, run="00001e10", error_message=raw_value)
        for raw_value in success_cases
    ]
    data_dir = write_tables(tmp_path / "data", benchmark_results=records)
    store_dir = str(tmp_path / "store")
    published_df = jobs.publish_benchmark_results(spark, data_dir, store_dir=store_dir)
    assert collect_by_key(published_df, "error_message", "success") == success_cases
    assert {row["run_id"] for row in collect_rows(published_df)} == {"00001e10"}
    assert_same_rows(
        jobs.publish_benchmark_results(spark, data_dir, store_dir=store_dir),
        collect_rows(published_df) * 2,
    )


def test_csv_can_be_reported_on_after_failed_append(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", benchmark_results=[call(1), call(3)])
    csv_dir = str(tmp_path / "csv")
    Store(spark, tmp_path / "store").replace(jobs.RESULTS_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        jobs.publish_benchmark_results(
            spark, data_dir, csv_dir, str(tmp_path / "store")
        )
    assert_same_rows(
        jobs.benchmark_run_report(spark, "unused", csv_dir=csv_dir),
        jobs.benchmark_run_report(spark, data_dir),
    )


def test_reports_and_exports_filter_by_run_and_query_type(spark, tmp_path):
    records = [
        call(1),
        call(2, query_type="PORTFOLIO_AGG"),
        call(3, run="other", query_type="PORTFOLIO_AGG"),
    ]
    data_dir = write_tables(tmp_path, benchmark_results=records)
    filters = {"run_id": "r", "query_type": "PORTFOLIO_AGG"}
    report_df = jobs.benchmark_run_report(spark, data_dir, duration_sec=10, **filters)
    assert collect_by_key(report_df, "run_id", "qps", "p50_ms") == {"r": (0.1, 2.0)}
    assert collect_by_key(
        jobs.export_benchmark_run(spark, data_dir, **filters), "run_id", "latency_ms"
    ) == {"r": 2.0}


def test_interpolated_and_rank_percentiles_differ_and_ignore_failures(spark, tmp_path):
    records = [*map(call, (1, 2, 3, 4)), call(900, "false"), call(5, None, level=25)]
    data_dir = write_tables(tmp_path, benchmark_results=records)
    report = collect_by_key(
        jobs.benchmark_run_report(spark, data_dir),
        "concurrency_level",
        "failure_rate_pct",
        "p50_ms",
        "max_ms",
    )
    assert report == {10: (20.0, 2.5, 4.0), 25: (100.0, None, None)}
    assert collect_by_key(
        jobs.latency_rank_percentiles(spark, data_dir),
        "concurrency_level",
        "errors",
        "p50_ms",
    ) == {10: (1, 3.0)}


def test_peak_comparison_uses_highest_successful_level_and_requires_both_warehouse_types(
    spark, tmp_path
):
    records = [
        call(8, run="both"),
        call(0.5, run="both", side=INTERACTIVE),
        call(1, "no", run="both", level=100),
        call(8, run="one-sided"),
        call(2, run="one-sided", side=INTERACTIVE, level=25),
    ]
    peaks_df = jobs.peak_comparison(
        spark, write_tables(tmp_path, benchmark_results=records)
    )
    assert collect_by_key(
        peaks_df,
        "run_id",
        "peak_level",
        "std_queries",
        "speedup_p50",
        "throughput_ratio",
    ) == {
        "both": (10, 1, 8.0, pytest.approx(1 / 120 / 0.1)),
        "one-sided": (25, 0, None, None),
    }


def test_latency_equal_to_sla_threshold_is_not_a_breach(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, benchmark_results=[call(5000), call(5000.001, "false")]
    )
    assert collect_by_key(
        jobs.sla_breaches(spark, data_dir), "run_id", "total", "breaches"
    ) == {"r": (2, 1)}


def test_concurrency_counts_overlaps_across_minutes_but_not_adjacent_intervals(
    spark, tmp_path
):
    intervals = [
        ("0:59", "1:02"),
        *[("1:00.500000", "1:01")] * 2,
        ("1:01", "1:03"),
        ("1:09", "1:08"),
        ("never", "1:05"),
    ]
    ts_prefix = "2026-01-31T12:0"
    records = [
        call(1, query_start=ts_prefix + start, query_end=ts_prefix + end)
        for start, end in intervals
    ]
    concurrency_df = jobs.measured_concurrency(
        spark, write_tables(tmp_path, benchmark_results=records)
    )
    assert collect_by_key(concurrency_df, "run_id", *concurrency_df.columns[3:]) == {
        "r": (3, 4.0, 0.75, 5.5 / 4, 2, 2)
    }


def test_timeline_partitions_one_concurrency_level_into_small_time_slices(spark):
    def make_timestamp(millis: int) -> str:
        return (datetime(2026, 1, 31) + timedelta(milliseconds=millis)).isoformat()

    records = [
        call(
            1, query_start=make_timestamp(millis), query_end=make_timestamp(millis + 70)
        )
        for millis in range(0, 120_000, 20)
    ]
    slice_counts_df = (
        timeline.build_concurrency_timeline(
            create_df(spark, "benchmark_results", records)
        )
        .groupBy("slice")
        .count()
    )
    assert max(collect_by_key(slice_counts_df, "slice", "count").values()) == 10


def test_overview_counts_interactive_only_failures_only_when_standard_has_none(
    spark, tmp_path
):
    records = [call(1, None, run, INTERACTIVE) for run in "aab"] + [
        call(1, run="a", level=2),
        call(1, "no", "b"),
    ]
    overview_df = jobs.run_overview(
        spark, write_tables(tmp_path, benchmark_results=records)
    )
    assert collect_by_key(
        overview_df,
        "run_id",
        "failed",
        "concurrency_levels",
        "is_default",
        "interactive_only_failures",
    ) == {
        "a": (2, [2, 10], False, 2),
        "b": (2, [10], True, 0),
    }


def test_speedup_clamps_denominator_to_one_ms_and_requires_both_warehouse_types(
    spark, tmp_path
):
    records = [
        call(10),
        call(30),
        call(0.25, side=INTERACTIVE),
        call(5, level=20),
        call(1, "0", "r", INTERACTIVE, 20),
    ]
    speedup_df = jobs.latency_speedup(
        spark, write_tables(tmp_path, benchmark_results=records)
    )
    assert collect_by_key(
        speedup_df, "concurrency_level", "p50_int", "speedup_p50", "speedup_p95"
    ) == {10: (0.25, 20.0, 29.0)}


def test_volume_taking_exactly_24_hours_is_not_flagged_over_24h(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        benchmark_results=[call(2)] * 120
        + [call(2, level=1)] * 119
        + [call(2, "false")],
    )
    costs_by_level = collect_by_key(
        jobs.cost_efficiency(spark, data_dir, daily_volume=86_400), "concurrency_level"
    )
    assert [
        costs_by_level[10][name]
        for name in ("qps", "hours_for_daily_volume", "daily_cost")
    ] == [1.0, 24.0, 60.0]
    assert (costs_by_level[10]["over_24h"], costs_by_level[1]["over_24h"]) == (
        False,
        True,
    )


def test_top_errors_breaks_ties_by_code_point_and_groups_by_full_message(
    spark, tmp_path
):
    messages = ["x" * 120 + "2", "x" * 120 + "1"] * 2 + ["b", "a", "Z", "", None]
    records = [call(1, "false", error_message=message) for message in messages] + [
        call(1, error_message="b")
    ]
    errors_df = jobs.top_errors(
        spark, write_tables(tmp_path, benchmark_results=records), k=5
    )
    expected = [("x" * 120, 2), ("x" * 120, 2), ("", 1), ("Z", 1), ("a", 1)]
    assert collect_by_key(errors_df, "rank_no", "error_summary", "occurrences") == dict(
        enumerate(expected, 1)
    )


def test_reports_read_published_results_from_store_and_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        benchmark_results=[call(4), call(9, "no"), call(1, "no", run="other")],
    )
    output_dirs = {
        "csv_dir": str(tmp_path / "csv"),
        "store_dir": str(tmp_path / "store"),
    }
    control_totals_df = jobs.build_benchmark_reports(
        spark, data_dir, run_id="r", **output_dirs
    ).filter("report = 'benchmark_run_report'")
    assert collect_by_key(
        control_totals_df, "source", "row_count", "control_total"
    ) == {"table": (1, 4.0), "csv": (1, 4.0)}
    assert (
        Store(spark, output_dirs["store_dir"]).read("csv_latency_by_query_type").count()
        == 3
    )
    for option, path in output_dirs.items():
        failures_df = jobs.failures_by_query_type(
            spark, "no data folder", **{option: path}
        )
        assert collect_by_key(failures_df, "run_id", "failed") == {"r": 1, "other": 1}


def test_dashboard_reports_scan_input_four_times_in_total(spark):
    records = [call(4), call(2, side=INTERACTIVE), call(9, "no", error_message="late")]
    calls_df = normalize_records(create_df(spark, "benchmark_results", records))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    dashboard.store_reports(
        Store(spark),
        "table",
        calls_df.mapInArrow(count_rows, calls_df.schema),
        Tariff(),
        DAILY_VOLUME,
    )
    assert rows_read.value == 4 * len(records)


EDGE_CASE_CALLS = [
    *[
        call(4),
        call(4),
        call(7, benchmark_mode="b"),
        call(1, benchmark_mode="a", error_message="ignored"),
    ],
    *[
        call(2, side=INTERACTIVE),
        call(3, side=INTERACTIVE, query_type=None),
        call(0) | {"latency_ms": None},
    ],
    *[
        call(9, "no", side=INTERACTIVE, error_message=message)
        for message in ("late", "late", "", None)
    ],
    *[call(9, None, level=50, side=INTERACTIVE, error_message="late")] * 3,
    *[
        call(5, run=None),
        call(6, run=None, side=INTERACTIVE),
        call(8) | {"warehouse_type": None},
    ],
    *[call(5, run="no level", level=None), call(1, "no", run="only failures")],
    *[
        call(5, run="untimed peak"),
        call(0, run="untimed peak", level=20) | {"latency_ms": None},
    ],
]


@pytest.mark.parametrize(
    "records, max_sorted", [([], 100), (EDGE_CASE_CALLS, 100), (EDGE_CASE_CALLS, 2)]
)
def test_stored_dashboard_reports_match_standalone_reports(
    spark, tmp_path, monkeypatch, records, max_sorted
):
    data_dir = write_tables(tmp_path, benchmark_results=records)
    store = Store(spark)
    calls_df = normalize_records(create_df(spark, "benchmark_results", records))
    with monkeypatch.context() as patch:
        patch.setattr(
            latency,
            "exact_percentiles",
            partial(latency.exact_percentiles, max_sorted=max_sorted),
        )
        dashboard.store_reports(store, "table", calls_df, Tariff(), DAILY_VOLUME)
    for report in (
        jobs.run_overview,
        jobs.benchmark_run_report,
        jobs.latency_by_query_type,
        jobs.latency_speedup,
        jobs.peak_comparison,
        jobs.cost_efficiency,
        jobs.failures_by_query_type,
        jobs.top_errors,
    ):
        assert_same_rows(
            store.read(f"table_{report.__name__}"), report(spark, data_dir)
        )


def assert_within_rank_error(estimates: list[dict], successes: list[dict]):
    keys = ("warehouse_type", "concurrency_level", "query_type")
    groups = defaultdict(list)
    for row in successes:
        groups[tuple(row[key] for key in keys)].append(row["latency_ms"])
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[tuple(row[key] for key in keys)])
        assert row["queries"] == len(values)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_approx_percentiles_are_within_rank_error_on_sample_data(spark, sample_dir):
    records = table_rows(sample_dir, "benchmark_results")
    successes = [
        row for row in records if (row["success"] or "").lower() in ("true", "1", "yes")
    ]
    assert_within_rank_error(
        collect_rows(jobs.approx_latency_percentiles(spark, sample_dir)), successes
    )


def test_approx_percentiles_are_within_rank_error_when_group_exceeds_sketch_size(spark):
    literals = {
        "warehouse_type": STANDARD,
        "concurrency_level": 10,
        "query_type": "POINT_LOOKUP",
        "success": True,
    }
    calls_df = spark.range(300_000).withColumns(
        {name: F.lit(value) for name, value in literals.items()}
    )
    calls_df = calls_df.withColumn("latency_ms", F.exp(F.xxhash64("id") / 2.0**60))
    assert_within_rank_error(
        collect_rows(latency.compute_approx_percentiles(calls_df)),
        collect_rows(calls_df),
    )
