from datetime import date, datetime, timedelta

from quaywatch.plans.regression import jobs
from quaywatch.plans.regression.error_rates import BASELINE_COLUMNS
from tests.support import assert_same_rows, collect_by_key, collect_rows, write_tables


def make_statements(
    day: date,
    total_count: int,
    error_count: int = 0,
    visible_at: datetime | None = None,
) -> list[dict]:
    noon = datetime(day.year, day.month, day.day, 12)
    row = {"start_time": noon, "visible_at": visible_at or noon}
    return [{**row, "error_code": ""}] * error_count + [row] * (
        total_count - error_count
    )


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_late_arriving_statements_count_only_for_days_without_a_snapshot(
    spark, tmp_path
):
    first_run = datetime(2026, 3, 30, 6)
    second_run = datetime(2026, 3, 31, 6)
    history = [
        *make_statements(march_date(29), 3, 1, visible_at=first_run),
        *make_statements(
            march_date(29), 5, 5, visible_at=first_run + timedelta(microseconds=1)
        ),
        *make_statements(march_date(20), 2, visible_at=second_run),
        *make_statements(date(2026, 2, 28), 1),
        *make_statements(date(2026, 2, 27), 1),
        *make_statements(date(2026, 4, 1), 1, visible_at=first_run),
    ]
    data_dir = write_tables(tmp_path / "data", query_history=history)
    store_dir = str(tmp_path / "store")
    snapshots_df = jobs.nightly_error_snapshots(spark, data_dir, store_dir=store_dir)
    assert collect_by_key(
        snapshots_df, "snapshot_date", "total_queries", "error_rate", "created_at"
    ) == {
        date(2026, 2, 28): (1, 0.0, first_run),
        march_date(20): (2, 0.0, second_run),
        march_date(29): (3, 33.3333, first_run),
    }
    assert_same_rows(
        jobs.take_error_snapshots(spark, data_dir, second_run, store_dir), snapshots_df
    )


def get_anomaly_flags(spark, data_dir, errors_per_day, **options):
    history = [
        row
        for day, errors in enumerate(errors_per_day, 10)
        for row in make_statements(march_date(day), 100, errors)
    ]
    daily_rows = collect_rows(
        jobs.regression_monitor(
            spark, write_tables(data_dir, query_history=history), **options
        )
    )
    return sorted(
        (day["errors"], day["is_anomaly"], day["over_threshold"]) for day in daily_rows
    )


def test_spike_is_flagged_as_anomaly_and_threshold_is_exclusive(spark, tmp_path):
    assert get_anomaly_flags(spark, tmp_path, [2] * 6 + [30]) == [
        (2, False, False)
    ] * 6 + [(30, True, True)]


def test_no_anomaly_for_boundary_value_constant_series_or_single_day(spark, tmp_path):
    assert not any(
        anomaly
        for _, anomaly, _ in get_anomaly_flags(
            spark, tmp_path / "line", [1, 2, 3], deviations=1
        )
    )
    assert not any(
        anomaly
        for _, anomaly, _ in get_anomaly_flags(spark, tmp_path / "flat", [7, 7, 7])
    )
    assert get_anomaly_flags(spark, tmp_path / "single", [50]) == [(50, False, True)]


def test_baseline_skips_days_without_statements(spark, tmp_path):
    history = [
        *make_statements(march_date(1), 3, 1),
        *make_statements(march_date(15), 2, 1),
        *make_statements(march_date(16), 1),
    ]
    baseline_df = jobs.error_rate_baseline(
        spark, write_tables(tmp_path, query_history=history)
    )
    assert collect_by_key(
        baseline_df, "snapshot_date", "baseline_error_rate", "delta_vs_baseline"
    ) == {
        march_date(1): (None, None),
        march_date(15): (33.3333, 16.6667),
        march_date(16): (41.66665, -41.66665),
    }


def test_stored_baselines_are_immutable_and_readable_without_query_history(
    spark, tmp_path
):
    late_rows = make_statements(march_date(20), 2, 2, visible_at=datetime(2026, 3, 31))
    history = [
        *make_statements(march_date(10), 4, 1),
        *late_rows,
        *make_statements(march_date(29), 2, 1),
        *make_statements(march_date(31), 1),
    ]
    store_dir = str(tmp_path / "store")
    jobs.stored_snapshot_baselines(
        spark,
        write_tables(tmp_path / "data", query_history=history),
        store_dir=store_dir,
    )
    assert collect_by_key(
        jobs.stored_error_snapshots(spark, store_dir),
        "snapshot_date",
        *BASELINE_COLUMNS
    ) == {
        march_date(10): (None, None),
        march_date(20): (25.0, 75.0),
        march_date(29): (25.0, 25.0),
        march_date(31): (58.333333, -58.333333),
    }
