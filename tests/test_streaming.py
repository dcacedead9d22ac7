import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.sources.schemas import REJECTED_EVENTS
from quaywatch.sources.store import Store
from quaywatch.sources.versions import Versions
from quaywatch.streaming import jobs
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_event,
    make_notice,
    query_duckdb,
    table_rows,
    write_tables,
)

HEADER = "c_custkey,c_name,c_nationkey,c_acctbal,c_mktsegment\n"


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Provide a runner that fails a job once its first batch is committed to the table, so the next run replays it."""

    def run_and_fail(job, *args, **kwargs):
        with monkeypatch.context() as patch:
            original_publish = Versions.publish

            def publish_and_fail(version_log, document):
                original_publish(version_log, document)
                raise RuntimeError("stopped by the test")

            patch.setattr(Versions, "publish", publish_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(*args, **kwargs)

    return run_and_fail


def test_stream_loads_files_exactly_once_across_restarts_and_fails_on_malformed_file(
    spark, tmp_path
):
    def write_landing_file(name: str, records: str) -> Path:
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / name).write_text(HEADER + records)
        return tmp_path / "landing" / name

    def run_load() -> dict:
        loaded_df = jobs.stream_landed_files(
            spark, str(tmp_path / "landing"), "customer", str(tmp_path / "target")
        )
        return collect_by_key(loaded_df, "c_custkey", "c_name")

    write_landing_file("a.csv", '1,"two\nlines",,,\n2,"",,,\n')
    assert run_load() == {1: "two\nlines", 2: ""}
    os.utime(write_landing_file("copied long ago.csv", "3,,,,\n"), (1e9, 1e9))
    assert run_load() == run_load() == {1: "two\nlines", 2: "", 3: None}
    # The second record is intentionally malformed.
    write_landing_file("c.csv", "4,d,,,\nfive,e,,,\n")
    with pytest.raises(StreamingQueryException):
        run_load()
    write_landing_file("c.csv", "4,d,,,\n5555,e,,,\n")
    assert set(run_load()) == {1, 2, 3, 4, 5555}


def test_daily_window_is_finalized_only_after_cutoff_and_ignores_late_data(
    spark, tmp_path
):
    noon = datetime(2026, 3, 1, 12)
    cutoff = datetime(2026, 3, 2, 6)
    one_microsecond = timedelta(microseconds=1)

    def ingest_batch(*arrival_times: datetime, **columns) -> dict:
        rows = [
            {"start_time": noon, "visible_at": arrival_time, **columns}
            for arrival_time in arrival_times
        ]
        data_dir = write_tables(tmp_path / "data", query_history=rows)
        daily_df = jobs.stream_daily_error_rate(
            spark, data_dir, store_dir=str(tmp_path / "store")
        )
        return collect_by_key(daily_df, "snapshot_date", "total_queries", "error_rate")

    assert ingest_batch(noon, noon) == {}
    assert ingest_batch(cutoff, error_code="") == {}
    assert ingest_batch(cutoff + one_microsecond) == {date(2026, 3, 1): (3, 33.3333)}
    assert ingest_batch(cutoff + timedelta(days=2), error_code="late") == {
        date(2026, 3, 1): (3, 33.3333)
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_daily_error_rate, "query_history"),
        (jobs.stream_detection_counts, "query_history"),
        (jobs.stream_benchmark_progress, "benchmark_results"),
    ],
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, sample_dir, tmp_path, stop_after_publishing, job, table
):
    rows = table_rows(sample_dir, table)
    random.Random(2).shuffle(rows)
    if job is jobs.stream_daily_error_rate:
        rows.sort(key=lambda row: row["visible_at"])
    batch_size = len(rows) // 3
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "data", detection_queries=table_rows(sample_dir, "detection_queries")
    )
    write_tables(tmp_path / "data", **{table: rows[:batch_size]})
    stop_after_publishing(job, spark, data_dir, store_dir=store_dir)
    write_tables(tmp_path / "data", **{table: rows[batch_size:-batch_size]})
    write_tables(tmp_path / "data", **{table: rows[-batch_size:]})
    result_df = job(spark, data_dir, files_per_batch=1, store_dir=store_dir)
    assert_same_rows(
        result_df, query_duckdb(sample_dir, load_portable_sql(job.__name__))
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quaywatch.sources.store.MAX_PENDING_UPSERTS", 2)
    benchmark_row = {
        "run_id": "r",
        "warehouse_name": "w",
        "concurrency_level": 10,
        "latency_ms": 1.0,
        "success": "true",
    }
    data_dir = write_tables(tmp_path / "data", benchmark_results=[])
    store_dir = str(tmp_path / "store")

    def get_success_counts() -> dict:
        return collect_by_key(
            Store(spark, store_dir).read(jobs.PROGRESS_TABLE), "run_id", "succeeded"
        )

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            jobs.stream_benchmark_progress,
            spark,
            data_dir,
            every="200 milliseconds",
            store_dir=store_dir,
        )
        try:
            for expected_count in (1, 2, 3):
                write_tables(tmp_path / "data", benchmark_results=[benchmark_row])
                deadline = time.monotonic() + 120
                while get_success_counts() != {"r": expected_count}:
                    assert not stream_future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_by_key(stream_future.result(), "run_id", "succeeded") == {"r": 3}


def test_late_or_duplicate_edit_does_not_overwrite_newer_edit(
    spark, tmp_path, stop_after_publishing, monkeypatch
):
    monkeypatch.setattr("quaywatch.streaming.assessments._BATCHES_PER_COMPACTION", 2)
    existing_assessment = {
        "bcr_id": "b/1",
        "assessment_id": 1,
        "notes": "start",
        "last_updated_at": datetime(2030, 1, 1),
    }
    data_dir = write_tables(
        tmp_path / "data",
        notice_registry=[make_notice("b/1"), make_notice("b/2")],
        assessments=[existing_assessment],
    )
    store_dir = str(tmp_path / "store")

    def write_edit_events(*edits: tuple[int, str, int]) -> None:
        events = [
            make_event(event_id, "edit", bcr_id, minute, edit={"notes": str(event_id)})
            for event_id, bcr_id, minute in edits
        ]
        write_tables(tmp_path / "data", notice_events=events)

    write_edit_events((5, "b/1", 10), (6, "unknown", 0))
    stop_after_publishing(
        jobs.stream_assessment_upserts, spark, data_dir, store_dir=store_dir
    )
    write_edit_events((9, "b/1", 9), (4, "b/1", 10), (1, "b/2", 0))
    write_edit_events((2, "b/2", 0), (9, "b/1", 9))
    result_df = jobs.stream_assessment_upserts(
        spark, data_dir, files_per_batch=1, store_dir=store_dir
    )
    assert collect_by_key(result_df, "bcr_id", "notes") == {"b/1": "5", "b/2": "2"}
    assert len(collect_by_key(result_df, "assessment_id")) == 2
    assert collect_by_key(
        Store(spark, store_dir).read(REJECTED_EVENTS), "event_id", "reason"
    ) == {6: "unknown notice"}
