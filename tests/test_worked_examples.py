"""Test reports against hand-calculated results on small datasets, covering time window and rounding edge cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from quaywatch.defaults import NOW
from quaywatch.plans.benchmarks import jobs as benchmarks
from quaywatch.plans.costs import jobs as costs
from quaywatch.plans.detection import jobs as detection
from quaywatch.plans.review import jobs as review
from quaywatch.plans.serving import jobs as serving
from quaywatch.plans.staging import jobs as staging
from quaywatch.streaming import jobs as streaming
from tests.support import (
    collect_by_key,
    make_event,
    make_notice,
    collect_rows,
    write_tables,
)

MB, TICK = 1024**2, timedelta(microseconds=1)

_ids = count()


def values(result, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)), key=repr
    )


def make_statement(start_time: datetime = NOW - TICK, **columns) -> dict:
    return {"query_id": f"q{next(_ids):05d}", "start_time": start_time, **columns}


def load(start_time: datetime = NOW - TICK, **columns) -> dict:
    return make_statement(
        start_time, query_type="COPY", query_tag="LOAD_TEST_A", **columns
    )


def make_attribution_row(tag: str, credits: str, start_time: datetime = NOW) -> dict:
    return make_statement(
        start_time, query_tag=tag, credits_attributed_compute=Decimal(credits)
    )


def make_benchmark_call(
    latency_ms: float,
    success: str | None,
    query_type: str = "POINT",
    concurrency: int = 1,
) -> dict:
    run_config = {
        "run_id": "r",
        "warehouse_name": "W",
        "warehouse_type": "STANDARD",
        "concurrency_level": concurrency,
    }
    return run_config | {
        "query_type": query_type,
        "latency_ms": latency_ms,
        "success": success,
    }


@pytest.fixture
def listings(tmp_path) -> str:
    file_sizes = {
        "empty": [0],
        "quarter": [MB // 4],
        "exact": [16 * MB] * 8,
        "over": [16 * MB] * 8 + [1],
    }
    files = [
        (f"{folder}/{index}", folder, size, NOW, NOW)
        for folder in file_sizes
        for index, size in enumerate(file_sizes[folder])
    ]
    return write_tables(
        tmp_path,
        staged_files=[*files, files[-1], ("gone/0", "gone", MB, NOW, NOW - TICK)],
    )


@pytest.fixture
def calls(tmp_path) -> str:
    succeeded = [
        make_benchmark_call(10.0, "True"),
        make_benchmark_call(10.0, "True"),
        make_benchmark_call(20.0, "1"),
        make_benchmark_call(120.0, "YES"),
    ]
    failed = [
        make_benchmark_call(40.0, " true"),
        make_benchmark_call(7.0, None, "ROLLUP", 2),
        make_benchmark_call(7.0, None, "ROLLUP", 2),
    ]
    return write_tables(tmp_path, benchmark_results=succeeded + failed)


def test_stage_file_stats_deduplicates_latest_listing_and_rounds_half_up(
    spark, listings
):
    report = staging.stage_file_stats(spark, listings)
    assert collect_by_key(
        report, "folder", "num_files", "avg_file_size_mb", "total_compressed_gb"
    ) == {
        "empty": (1, 0.0, 0.0),
        "quarter": (1, 0.3, 0.0),
        "exact": (8, 16.0, 0.13),
        "over": (9, 14.2, 0.13),
    }


def test_unload_file_plan_doubles_file_count_one_byte_over_size_limit(spark, listings):
    plan = staging.unload_file_plan(spark, listings).filter(
        "warehouse_size = 'X-Small' AND max_file_mb = 16"
    )
    assert collect_by_key(plan, "folder", "total_files") == {
        "empty": 0,
        "quarter": 8,
        "exact": 8,
        "over": 16,
    }


def test_thread_utilisation_reports_idle_threads_only_when_threads_exceed_files(
    spark, listings
):
    report = staging.thread_utilisation(spark, listings).filter("folder = 'over'")
    actual = collect_by_key(
        report, "warehouse_size", "busy_threads", "idle_threads", "utilisation"
    )
    assert (actual["X-Small"], actual["Small"], actual["2X-Large"]) == (
        (8, 0, 1.0),
        (9, 7, 9 / 16),
        (9, 247, 9 / 256),
    )


def test_latest_loads_uses_inclusive_thirty_day_lookback(spark, tmp_path):
    window_start = datetime(2026, 3, 2, 12)
    history = [
        load(window_start - TICK),
        load(window_start, query_id="b"),
        load(window_start, query_id="a", execution_time=1005),
    ]
    latest = costs.latest_loads(
        spark, write_tables(tmp_path, query_history=[*history, load(query_id="c")])
    )
    assert collect_by_key(latest, "query_id", "rank_no", "exec_sec") == {
        "c": (1, None),
        "a": (2, 1.01),
        "b": (3, None),
    }


def test_cloud_services_by_type_ranks_by_rounded_credits_with_nulls_last(
    spark, tmp_path
):
    credit_usage = [
        (None, "0.00014"),
        ("B", "0.00012"),
        ("A", "0.00002"),
        ("A", "0.00003"),
        ("A", "0"),
        ("b", "0.00015"),
    ]
    history = [
        make_statement(
            query_type=query_type, credits_used_cloud_services=Decimal(credits)
        )
        for query_type, credits in credit_usage
    ]
    history.append(
        make_statement(NOW, query_type="LATE", credits_used_cloud_services=Decimal(1))
    )
    ranked = costs.cloud_services_by_type(
        spark, write_tables(tmp_path, query_history=history)
    )
    assert collect_by_key(
        ranked, "rank_no", "query_type", "num_queries", "total_cs_credits"
    ) == {
        1: ("b", 1, 0.0002),
        2: ("A", 2, 0.0001),
        3: ("B", 1, 0.0001),
        4: (None, 1, 0.0001),
    }


def test_benchmark_tag_rollup_excludes_window_start_and_ignores_null_timings(
    spark, tmp_path
):
    window_start = datetime(2026, 4, 1, 8)
    timings = [(window_start, 900), (window_start + TICK, 1), (NOW, 2), (NOW, None)]
    history = [
        make_statement(
            start_time, query_tag="IT-BENCH-1", total_elapsed_time=elapsed_ms
        )
        for start_time, elapsed_ms in timings
    ]
    data_dir = write_tables(
        tmp_path, query_history=[*history, make_statement(query_tag="it_bench_1")]
    )
    rollup = costs.benchmark_tag_rollup(spark, data_dir)
    assert collect_by_key(rollup, "query_tag", "query_count", "avg_elapsed_ms") == {
        "IT-BENCH-1": (3, 1.5)
    }


def test_estimated_vs_attributed_uses_null_safe_join_on_warehouse_name(spark, tmp_path):
    history = [
        load(warehouse_size=size, total_elapsed_time=1_800_000)
        for size in ("Medium", "X-Large")
    ]
    history.append(
        load(warehouse_name="FREE", warehouse_size="Small", total_elapsed_time=0)
    )
    attributions = [
        *[make_attribution_row("LOAD_TEST_A", "1")] * 2,
        make_attribution_row("LOAD_TEST_A", "5", datetime(2026, 3, 25, 12)),
    ]
    attributions.append(
        make_attribution_row("LOAD_TEST_A", "90", datetime(2026, 3, 25, 12) - TICK)
    )
    attributions.append(
        make_attribution_row("LOAD_TEST_A", "1") | {"warehouse_name": "FREE"}
    )
    data_dir = write_tables(
        tmp_path, query_history=history, query_attribution=attributions
    )
    report = costs.estimated_vs_attributed(spark, data_dir)
    actual = collect_by_key(
        report,
        "warehouse_name",
        "runs",
        "estimated_credits",
        "attributed_credits",
        "ratio",
    )
    assert actual == {None: (2, 2.0, 3.0, 1.5), "FREE": (1, 0.0, 1.0, None)}


def test_generated_securities_and_accounts_cycle_attributes_from_first_id(
    spark, tmp_path
):
    positions = [{"account_id": account_id} for account_id in (7, 7, 8, 20, 21, 90)]
    data_dir = write_tables(
        tmp_path,
        securities=[{"security_id": 50 + index} for index in range(12)],
        positions=positions,
    )
    securities = collect_by_key(
        serving.generate_securities(spark, data_dir),
        "security_id",
        "cusip",
        "asset_class",
        "sector",
    )
    assert sorted(securities) == list(range(1, 13))
    assert securities[11] == ("SEC-00000011", "EQUITY", "STAPLES")
    assert securities[12] == ("SEC-00000012", "FIXED_INCOME", "TECHNOLOGY")
    assert values(
        serving.generate_accounts(spark, data_dir),
        "account_number",
        "account_type",
        "status",
    )[2:] == [
        ("ACCT-0000000003", "PENSION", "DORMANT"),
        ("ACCT-0000000004", "ENDOWMENT", "ACTIVE"),
        ("ACCT-0000000005", "INSTITUTIONAL", "ACTIVE"),
    ]


def test_batch_portfolio_summary_deduplicates_requested_accounts(spark, tmp_path):
    today = NOW.date()
    holdings = [
        (1, 1, Decimal(10), Decimal(4)),
        (1, 1, Decimal(5), None),
        (1, 2, None, Decimal(1)),
    ]
    holdings += [(1, 99, Decimal(50), Decimal(1)), (2, 1, Decimal(70), Decimal(1))]
    data_dir = write_tables(
        tmp_path,
        positions=[
            (index, *position[:2], today, 1, *position[2:])
            for index, position in enumerate(holdings)
        ],
        securities=[{"security_id": 1}, {"security_id": 2, "asset_class": "CASH"}],
        lookup_requests=[
            (1, 1, today, 5.0),
            (2, 1, date(2020, 1, 1), 95.0),
            (3, 3, today, 5.0),
        ],
    )
    summary = serving.batch_portfolio_summary(spark, data_dir)
    actual = collect_by_key(
        summary,
        "rank_no",
        "asset_class",
        "position_count",
        "total_pnl",
        "avg_position_size",
    )
    assert actual == {1: (None, 2, 6, 7.5), 2: ("CASH", 1, None, None)}


def test_query_type_reports_interpolate_success_latency_percentiles_and_count_failures(
    spark, calls
):
    percentiles = collect_by_key(
        benchmarks.latency_by_query_type(spark, calls), "percentile_name", "latency_ms"
    )
    assert percentiles == pytest.approx({"p50": 15, "p95": 105, "p99": 117})
    assert collect_by_key(
        benchmarks.failures_by_query_type(spark, calls), "query_type", "failed"
    ) == {"POINT": 1, "ROLLUP": 2}


def test_benchmark_server_costs_matches_concurrency_level_by_exact_query_tag(
    spark, calls, tmp_path
):
    tag = "IT_BENCH_W_1_r"
    history = [
        make_statement(query_tag=tag, total_elapsed_time=8),
        make_statement(query_tag=tag),
        make_statement(query_tag=f"{tag}2"),
    ]
    write_tables(
        tmp_path,
        query_history=history,
        query_attribution=[
            *[make_attribution_row(tag, "0.5")] * 2,
            make_attribution_row(tag, "1.5"),
        ],
    )
    report = benchmarks.benchmark_server_costs(spark, calls)
    actual = collect_by_key(
        report,
        "concurrency_level",
        "avg_client_ms",
        "server_queries",
        "avg_server_ms",
        "cost_usd",
    )
    assert actual == {1: (40.0, 2, 8.0, 5.0), 2: (7.0, 0, None, None)}


def test_stream_benchmark_progress_has_null_latency_when_all_calls_fail(spark, calls):
    progress = streaming.stream_benchmark_progress(spark, calls)
    actual = collect_by_key(
        progress, "concurrency_level", "succeeded", "failed", "avg_ms", "max_ms"
    )
    assert actual == {1: (4, 1, 40.0, 120.0), 2: (0, 2, None, None)}


def test_historical_bundles_and_unbundled_notices_filter_by_flag_not_id(
    spark, tmp_path
):
    registry = [
        make_notice("2026_01/a"),
        make_notice("2024_01/a"),
        make_notice("2024_01/b", unbundled=True, title="", category=" "),
    ]
    registry.append(make_notice("unbundled/c", unbundled=True, title="Own"))
    data_dir = write_tables(
        tmp_path,
        notice_registry=registry,
        assessments=[{"bcr_id": "unbundled/c", "nonprod_status": "Tested"}],
        notice_events=[
            make_event(
                1,
                "bundle_list",
                payload='[{"name": "2026_01", "isDefault": true, "isEnabled": true}]',
            )
        ],
    )
    assert collect_by_key(
        review.historical_bundles(spark, data_dir), "bundle_id", "notice_count"
    ) == {"2024_01": 2}
    unbundled = collect_by_key(
        review.unbundled_notices(spark, data_dir), "label", "category", "nonprod_status"
    )
    assert unbundled == {
        "2024_01/b": (" ", "Not Started"),
        "Own": ("\N{EM DASH}", "Tested"),
    }


@pytest.fixture
def detections(tmp_path) -> str:
    window_start = datetime(2026, 3, 25)
    history = [
        make_statement(
            window_start - TICK, query_id="old", query_text="a_b", error_code=""
        ),
        make_statement(window_start, query_id="second", query_text="A\nB and more"),
        make_statement(window_start, query_id="first", query_text="axb"),
        make_statement(query_text="not axb"),
        make_statement(),
    ]
    patterns = {
        "2026_01/hit": "a_b%",
        "2026_01/miss": "zzz",
        "2026_01/rare": "yyy",
        "2026_01/blank": None,
    }
    detection_queries = [
        {"bcr_id": bcr_id, "match_pattern": pattern}
        for bcr_id, pattern in patterns.items()
    ]
    return write_tables(
        tmp_path, query_history=history, detection_queries=detection_queries
    )


def test_detection_samples_cover_one_week_and_streaming_counts_cover_all_dates(
    spark, detections
):
    assert collect_by_key(
        detection.detection_samples(spark, detections), "query_id", "sample_no"
    ) == {"first": 1, "second": 2}
    counts = streaming.stream_detection_counts(spark, detections)
    actual = collect_by_key(counts, "query_date", "affected_queries", "failed_queries")
    assert actual == {date(2026, 3, 24): (1, 1), date(2026, 3, 25): (2, 0)}


def test_exposure_priorities_ranks_by_affected_count_then_impact_with_nulls_last(
    spark, detections, tmp_path
):
    impacts = {
        "hit": "Medium",
        "miss": "Medium",
        "rare": "High",
        "blank": "High",
        "minor": "Low",
    }
    registry = [
        make_notice(f"2026_01/{name}", impact_default=impacts[name], ebd="May 1, 2026")
        for name in impacts
    ]
    write_tables(
        tmp_path,
        notice_registry=registry,
        assessments=[],
        notice_events=[
            make_event(
                1,
                "bundle_list",
                payload='[{"name": "2026_01", "isDefault": false, "isEnabled": true}]',
            )
        ],
    )
    assert collect_by_key(
        detection.exposure_priorities(spark, detections),
        "rank_no",
        "bcr_id",
        "affected_count",
    ) == {
        1: ("2026_01/hit", 2),
        2: ("2026_01/rare", 0),
        3: ("2026_01/miss", 0),
        4: ("2026_01/blank", None),
    }
