import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from quaywatch.defaults import NOW
from quaywatch.plans.costs import jobs
from quaywatch.plans.portable_sql import load_portable_sql
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    collect_rows,
    query_duckdb,
    write_tables,
)

_ids = count()


def load(size="Small", elapsed=1000, **columns) -> dict:
    return {
        "query_id": f"q{next(_ids):05d}",
        "query_type": "COPY",
        "query_tag": "LOAD_TEST_SMALL",
        "warehouse_size": size,
        "total_elapsed_time": elapsed,
        "start_time": NOW - timedelta(minutes=5),
        **columns,
    }


def test_load_runs_include_only_tagged_copy_statements(spark, tmp_path):
    tags = ["LOAD_TEST_", "LOADxTESTy", "load_test_small", "LOAD_TEST", "", None]
    history = [load(query_tag=tag) for tag in tags] + [load(query_type="copy")]
    runs = collect_rows(
        jobs.load_run_detail(spark, write_tables(tmp_path, query_history=history))
    )
    assert sorted(run["query_tag"] for run in runs) == ["LOAD_TEST_", "LOADxTESTy"]


def test_cost_uses_unrounded_credits_and_is_null_for_size_without_rate(spark, tmp_path):
    history = [
        load("X-Small", 170, execution_time=1005),
        load("X-Small", None),
        load("X-Large", 500),
    ]
    report_df = jobs.load_sizing_report(
        spark, write_tables(tmp_path, query_history=history)
    )
    metrics = collect_by_key(
        report_df,
        "warehouse_size",
        "runs",
        "avg_exec_sec",
        "avg_credits_per_load",
        "avg_cost_usd",
    )
    assert metrics == {
        "X-Small": (2, 1.01, 0.0, 0.0001),
        "X-Large": (1, None, None, None),
    }


def test_downstream_reports_reuse_stored_timings(spark, tmp_path):
    history = [load(elapsed=3_600_000, warehouse_name="A"), load(warehouse_name="B")]
    data_dir = write_tables(tmp_path / "data", query_history=history)
    store_dir = str(tmp_path / "store")
    report_df = jobs.load_sizing_report(
        spark, data_dir, credit_price=2.1, warehouse="A", store_dir=store_dir
    )
    assert collect_by_key(report_df, "warehouse_name", "avg_cost_usd") == {"A": 4.2}
    assert collect_by_key(
        jobs.load_run_detail(spark, data_dir, store_dir),
        "warehouse_name",
        "elapsed_sec",
    ) == {"A": 3600.0}


def test_last_hour_window_includes_start_and_excludes_end(spark, tmp_path):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    history = [
        load(query_id="early", start_time=NOW - hour - microsecond),
        load(query_id="first", start_time=NOW - hour),
        load(
            query_id="last",
            start_time=NOW - microsecond,
            credits_used_cloud_services=Decimal("0.0000005"),
        ),
        load(query_id="late", start_time=NOW),
    ]
    ranked_df = jobs.recent_load_credits(
        spark, write_tables(tmp_path, query_history=history)
    )
    assert collect_by_key(ranked_df, "query_id", "rank_no", "cs_credits") == {
        "last": (1, 0.000001),
        "first": (2, None),
    }


def test_right_sizing_breaks_cost_ties_by_speed(spark, tmp_path):
    history = [load("X-Small", ms) for ms in (666, 667, 667)] + [
        load("Small", ms) for ms in (333, 333, 334)
    ]
    sizing_df = jobs.right_size_warehouses(
        spark, write_tables(tmp_path, query_history=[*history, load("Large", 100)])
    )
    assert collect_by_key(
        sizing_df, "warehouse_size", "diminishing", "recommended"
    ) == {
        "X-Small": (False, False),
        "Small": (False, True),
        "Large": (True, False),
    }


def test_scaling_fit_detects_linear_scaling_and_skips_single_size_warehouses(
    spark, tmp_path
):
    history = [
        load("X-Small", 64_000),
        load("Medium", 16_000),
        load("Large", 1, error_code=""),
        load("Large", 0),
    ]
    history += [load(warehouse_name="single", elapsed=ms) for ms in (10, 20)]
    [fit] = collect_rows(
        jobs.load_scaling_fit(spark, write_tables(tmp_path, query_history=history))
    )
    assert tuple(fit.values()) == pytest.approx((None, 2, 2.0, 64.0, 4.0))


def test_billable_credits_deduplicate_charges_and_are_never_negative(spark, tmp_path):
    yesterday = NOW - timedelta(days=1)
    tiny_charge = ("a", None, None, NOW, Decimal("0.000000001"))
    data_dir = write_tables(
        tmp_path,
        query_history=[load(start_time=NOW, credits_used_cloud_services=Decimal("1"))],
        query_attribution=[
            tiny_charge,
            tiny_charge,
            ("b", None, None, yesterday, Decimal(5)),
        ],
    )
    billable = collect_by_key(
        jobs.billable_cloud_services(spark, data_dir), "usage_date", "billable_credits"
    )
    assert billable == {NOW.date(): Decimal("0.9999999999"), yesterday.date(): 0}


def test_attributed_credits_deduplicate_charges_and_do_not_treat_null_as_zero(
    spark, tmp_path
):
    week_ago = NOW - timedelta(days=7)
    charges = [
        ("a", week_ago, "0.000001"),
        ("a", week_ago, "0.000001"),
        ("b", NOW, "0.000032"),
        ("c", NOW, None),
    ]
    charges.append(("too old", week_ago - timedelta(microseconds=1), "5"))
    rows = [
        (query_id, "LOAD_TEST_LARGE", None, ts, credits and Decimal(credits))
        for query_id, ts, credits in charges
    ]
    report_df = jobs.attributed_load_credits(
        spark, write_tables(tmp_path, query_attribution=rows)
    )
    assert collect_by_key(report_df, "warehouse_name", *report_df.columns[2:]) == {
        None: (4, 3, 0.000033, 0.000017, 0.0)
    }


def make_statement(
    second: float, seconds: float | None, size="X-Small", warehouse="w", **columns
) -> dict:
    start_time = NOW + timedelta(seconds=second)
    return load(
        size,
        seconds and int(1000 * seconds),
        start_time=start_time,
        warehouse_name=warehouse,
        **columns,
    )


def test_warehouse_suspends_exactly_one_minute_after_last_statement_ends(
    spark, tmp_path
):
    history = [
        make_statement(0, 300),
        make_statement(100, 1, "Small"),
        make_statement(100, 0, "2X-Large"),
        make_statement(359, 1),
    ]
    history += [
        make_statement(420, 0, "Medium"),
        make_statement(450, 99, "small"),
        make_statement(450, -1),
        make_statement(450, None),
    ]
    periods_df = jobs.warehouse_uptime_billing(
        spark, write_tables(tmp_path, query_history=history)
    )
    first_end = NOW + timedelta(seconds=420)
    assert collect_by_key(
        periods_df,
        "resumed_at",
        "suspended_at",
        "statements",
        "uptime_sec",
        "idle_sec",
        "credits",
    ) == {
        NOW: (first_end, 4, 420.0, 119.0, (100 + 259 * 32 + 61) / 3600),
        first_end: (first_end + timedelta(seconds=60), 1, 60.0, 60.0, 240 / 3600),
    }


def test_contention_window_includes_load_start_and_excludes_load_end(spark, tmp_path):
    def make_query(second: float, queued_ms: int | None, warehouse="w") -> dict:
        return make_statement(
            second,
            500,
            warehouse=warehouse,
            query_type="SELECT",
            queued_overload_time=queued_ms,
        )

    loads = [
        make_statement(0, 200),
        make_statement(10, 5),
        make_statement(300, 0),
        make_statement(0, 999, warehouse="only loads"),
    ]
    queries = [
        make_query(0, 30),
        make_query(12, 0),
        make_query(199.999, None),
        make_query(200, 8),
        make_query(300, 0),
        make_query(5, 1, "no loads"),
    ]
    report_df = jobs.load_query_contention(
        spark, write_tables(tmp_path, query_history=loads + queries)
    )
    assert collect_by_key(report_df, *report_df.columns) == {
        "w": (3, True, 3, 1, 15.0, 2, 1, 4.0),
        "only loads": (1, False, 0, 0, None, 0, 0, None),
    }


@pytest.mark.parametrize(
    "job", [jobs.warehouse_uptime_billing, jobs.load_query_contention]
)
def test_both_timeline_passes_share_one_scan_and_one_time_slice_shuffle(
    spark, tmp_path, job
):
    plan = get_executed_plan(
        job(
            spark,
            write_tables(
                tmp_path, query_history=[make_statement(0, 1), make_statement(900, 1)]
            ),
        )
    )
    node_counts = {
        node: plan.count(node)
        for node in ("FileScan", "- Exchange", "ReusedExchange", "Join")
    }
    assert node_counts == {
        "FileScan": 1,
        "- Exchange": 5,
        "ReusedExchange": 1,
        "Join": 0,
    }


@pytest.mark.parametrize(
    "job", [jobs.warehouse_uptime_billing, jobs.load_query_contention]
)
def test_sliced_timeline_matches_reference_sql_for_long_duplicate_and_incomplete_statements(
    spark, tmp_path, job
):
    rng = random.Random(3)
    durations = [None, -700, 0, 0, 0, 10, 10, 10, 20, 20, 59.999, 60, 600, 1500]
    history = [
        load(
            rng.choice(["X-Small", "Small", "2X-Large", "Large", None]),
            (seconds := rng.choice(durations)) and round(1000 * seconds),
            start_time=base_time + timedelta(seconds=rng.randrange(-1800, 1800, 20)),
            warehouse_name=warehouse,
            query_type=rng.choice(["COPY", "SELECT", "SELECT", None]),
            queued_overload_time=rng.choice([None, 0, 7]),
        )
        for warehouse in (None, "", *"abcdefghijklmnopqrstuvwxyz")
        for base_time in (NOW, datetime(1970, 1, 1))
        for _ in range(rng.randrange(1, 120))
    ]
    data_dir = write_tables(tmp_path, query_history=history + history[::7])
    expected = query_duckdb(data_dir, load_portable_sql(job.__name__))
    write_tables(
        tmp_path,
        query_history=[
            load(start_time=None, warehouse_name=name) for name in ("a", "untimed")
        ],
    )
    assert_same_rows(job(spark, data_dir), expected)


def test_one_hour_auto_suspend_extends_uptime_across_empty_time_slices(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        query_history=[
            make_statement(0, 1),
            make_statement(3600, 0),
            make_statement(7200, 0),
        ],
    )
    periods_df = jobs.warehouse_uptime_billing(spark, data_dir, auto_suspend_sec=3600)
    assert collect_by_key(
        periods_df, "resumed_at", "statements", "uptime_sec", "idle_sec"
    ) == {
        NOW: (2, 7200.0, 7199.0),
        NOW + timedelta(hours=2): (1, 3600.0, 3600.0),
    }
