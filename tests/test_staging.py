import os
import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import partial, reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.functions.sizes import MB
from quaywatch.plans.staging import jobs, listings, loading
from quaywatch.sources.csv_files import read_csv, write_csv
from quaywatch.sources.store import Store
from quaywatch.streaming.jobs import stream_landed_files
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    create_df,
    get_physical_plan,
    collect_rows,
    table_rows,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 3, day) for day in (23, 24, 25))
FILES_SCHEMA = "file_path string, folder string, size_bytes bigint"


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads ``stage`` with a fresh Store instance and returns the appended and stored IDs."""
    (tmp_path / "stage").mkdir()

    def run_load(**options):
        store = Store(spark, tmp_path / "store")
        appended_df = loading.load_folder(
            store,
            "numbers",
            str(tmp_path / "stage"),
            StructType.fromDDL("id int"),
            **options,
        )
        return tuple(
            sorted(row["id"] for row in collect_rows(df))
            for df in (appended_df, store.read("numbers"))
        )

    return run_load


def test_each_file_version_is_loaded_once_unless_forced(tmp_path, load):
    first_file = tmp_path / "stage/a.csv"
    second_file = tmp_path / "stage/b [*] {x} 100%.csv"
    assert load() == ([], [])
    first_file.write_text("id\n1\n")
    assert load() == ([1], [1])
    second_file.write_text("id\n2\n")
    assert load() == ([2], [1, 2])
    assert load() == ([], [1, 2])
    first_file.write_text("id\n3\n")
    os.utime(first_file, (1e9, 1e9))
    assert load() == ([3], [1, 2, 3])
    assert load(force=True, files_per_read=1) == ([2, 3], [1, 2, 2, 3, 3])


def test_malformed_file_aborts_load_and_retry_after_fix_loads_all_rows(tmp_path, load):
    for index in range(3):
        (tmp_path / f"stage/{index}.csv").write_text(f"id\n{index}\n")
    # This file is intentionally malformed.
    (tmp_path / "stage/z.csv").write_text("id\nx\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(files_per_read=1)
    (tmp_path / "stage/z.csv").write_text("id\n9\n")
    assert load() == ([0, 1, 2, 9], [0, 1, 2, 9])


def test_unioned_load_reports_scan_each_stored_folder_once(spark, tmp_path):
    store = Store(spark)
    schema = StructType.fromDDL("id int, amount decimal(12,2)")
    reports = []
    batches = [
        (None, False),
        ("1,\n,\n", False),
        ("2,0.25\n2,0.25\n3,\n", False),
        (None, False),
        (None, True),
    ]
    for load_no, (lines, force) in enumerate(batches):
        if lines:
            (tmp_path / f"{load_no}.csv").write_text(f"id,amount\n{lines}")
        appended_df = loading.load_folder(
            store, "amounts", str(tmp_path), schema, force
        )
        report_df = loading.build_load_report(
            appended_df, store.parts("amounts"), F.sum("amount").alias("total")
        )
        reports.append(report_df.withColumn("load_no", F.lit(load_no)))
    result_df = reduce(DataFrame.union, reports)
    assert get_executed_plan(result_df).count("FileScan") == 3
    assert dict(result_df.dtypes)["total"] == "decimal(22,2)"
    assert collect_by_key(
        result_df, "load_no", "rows_loaded", "table_rows", "total"
    ) == {
        0: (0, 0, None),
        1: (2, 2, None),
        2: (3, 5, Decimal("0.50")),
        3: (0, 5, Decimal("0.50")),
        4: (5, 10, Decimal("1.00")),
    }


def test_load_report_reflects_target_table_after_merges_and_upserts(spark, monkeypatch):
    monkeypatch.setattr("quaywatch.sources.store.FOLDERS_PER_MERGE", 2)
    store = Store(spark)
    schema = "bcr_id string, amount int"

    def collect_report(appended_df: DataFrame) -> tuple:
        return tuple(
            loading.build_load_report(
                appended_df, store.parts("assessments"), F.sum("amount").alias("total")
            ).first()
        )

    appended_dfs = (
        store.append("assessments", create_df(spark, schema, [(key, 10)]))
        for key in "abc"
    )
    assert [collect_report(appended_df) for appended_df in appended_dfs] == [
        (1, 1, 10),
        (1, 2, 20),
        (1, 3, 30),
    ]
    upserted_df = store.upsert("assessments", create_df(spark, schema, [("a", 1)]))
    assert collect_report(upserted_df) == (1, 3, 21)
    assert tuple(
        loading.build_load_report(
            upserted_df, store.read("assessments"), F.min("bcr_id")
        ).first()
    ) == (1, 3, "a")


def test_bulk_load_is_idempotent(spark, tmp_path):
    customers = [(1, ' "a",\r\nb ', 1, 0.1 + 0.2, ""), (2, None, None, None, "\\N")]
    data_dir = write_tables(tmp_path / "data", customer=customers)
    dirs = {"stage_dir": str(tmp_path / "stage"), "store_dir": str(tmp_path / "store")}
    for _ in range(2):
        loaded_rows = collect_rows(
            jobs.bulk_unload_and_load(spark, data_dir, loads=2, **dirs)
        )
        assert sorted(tuple(row.values()) for row in loaded_rows) == [
            (*customer, 2) for customer in customers
        ]
    staged_paths = [
        row["file_path"]
        for row in collect_rows(jobs.list_stage(spark, dirs["stage_dir"]))
    ]
    assert read_csv(spark, staged_paths).count() == len(customers)


def test_table_round_trips_through_size_limited_unload_compaction_and_load(
    spark, sample_dir, tmp_path
):
    stage_dir, compacted_dir, store_dir = (
        str(tmp_path / name) for name in ("small", "large", "store")
    )
    history = table_rows(sample_dir, "query_history")
    jobs.unload_gzip_csv(spark, sample_dir, max_file_bytes=200_000, stage_dir=stage_dir)
    assert jobs.list_stage(spark, stage_dir).count() > 5
    assert (
        jobs.compact_staged_files(
            spark, stage_dir, "query_history", compacted_dir
        ).count()
        == 1
    )
    for rows_loaded in (len(history), 0):
        report_df = jobs.load_stage(spark, compacted_dir, "query_history", store_dir)
        assert collect_rows(report_df) == [
            {"rows_loaded": rows_loaded, "table_rows": len(history)}
        ]
    assert_same_rows(Store(spark, store_dir).read("query_history"), history)


def test_preview_shows_positional_fields_and_skips_headers(spark, tmp_path):
    df = create_df(
        spark, "id int, name string", [(1, 'a "b"'), (2, None), (3, "")]
    ).repartition(3)
    write_csv(df, str(tmp_path))
    preview = collect_by_key(
        jobs.preview_stage(spark, str(tmp_path)), "field_1", "field_2", "field_3"
    )
    assert preview == {"1": ('a "b"', None), "2": (None, None), "3": ("", None)}
    assert jobs.preview_stage(spark, str(tmp_path), rows=2).count() == 2


def test_compaction_writes_files_in_target_size_range_and_preserves_rows(
    spark, tmp_path
):
    df = spark.range(0, 20_000, 1, 40).select(
        "id", F.when(F.col("id") % 9 > 0, F.md5(F.hex("id"))).alias("text")
    )
    write_csv(df, str(tmp_path / "small"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "small").iterdir()
    }
    compacted_dir = loading.compact_folder(
        spark, str(tmp_path / "small"), df.schema, str(tmp_path / "large"), 50_000
    )
    sizes = [path.stat().st_size for path in Path(compacted_dir).glob("*.csv.gz")]
    assert 1 < len(sizes) < 10 and all(50_000 <= size <= 125_000 for size in sizes)
    assert_same_rows(read_csv(spark, compacted_dir, df.schema), df)
    assert {
        path: path.read_bytes() for path in (tmp_path / "small").iterdir()
    } == original_contents


def test_compaction_shuffles_only_oversized_files(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 20).select("id", F.md5(F.hex("id")).alias("text"))
    write_csv(df, str(tmp_path))
    assert "Exchange" not in get_physical_plan(
        loading.read_records_for_compaction(spark, str(tmp_path), df.columns, 50_000)
    )
    write_csv(df.coalesce(1), str(tmp_path))
    compacted_dir = loading.compact_folder(
        spark, str(tmp_path), df.schema, smallest=50_000
    )
    assert (
        max(path.stat().st_size for path in Path(compacted_dir).glob("*.csv.gz"))
        <= 125_000
    )
    assert_same_rows(read_csv(spark, compacted_dir, df.schema), df.union(df))


def test_every_loader_reads_each_row_once_after_repeated_unload_of_custom_table(
    spark, tmp_path
):
    data_dir, stage_dir, compacted_dir = (
        str(tmp_path / name) for name in ("data", "stage", "compacted")
    )
    source_df = create_df(
        spark,
        "id int, at timestamp_ntz, note string",
        [(1, MONDAY, 'a "b"\n'), (2, None, "")],
    )
    source_df.write.parquet(f"{data_dir}/own.parquet")
    for _ in range(2):
        assert_same_rows(
            jobs.stage_any_table(
                spark,
                data_dir,
                "own",
                80,
                stage_dir,
                compacted_dir,
                str(tmp_path / "copy"),
            ),
            source_df,
        )
    assert_same_rows(
        stream_landed_files(spark, stage_dir, "own", str(tmp_path / "streamed")),
        source_df,
    )

    (tmp_path / "stage/theirs.csv").write_text("id,at,note\n3,,late\n")
    expected = [*collect_rows(source_df), {"id": 3, "at": None, "note": "late"}]
    assert_same_rows(
        stream_landed_files(spark, stage_dir, "own", str(tmp_path / "streamed")),
        expected,
    )
    jobs.compact_staged_files(spark, stage_dir, "own", compacted_dir)
    for index, source_dir in enumerate((stage_dir, compacted_dir)):
        jobs.load_stage(spark, source_dir, "own", str(tmp_path / f"store{index}"))
        assert_same_rows(Store(spark, tmp_path / f"store{index}").read("own"), expected)
    with pytest.raises(FileExistsError, match="theirs.csv"):
        jobs.unload_gzip_csv(spark, data_dir, "own", stage_dir=stage_dir)


@pytest.mark.parametrize(
    "loader",
    [jobs.load_stage, partial(jobs.load_stage, force=True), stream_landed_files],
)
def test_unclosed_quote_fails_load_and_leaves_store_unchanged(spark, tmp_path, loader):
    (tmp_path / "stage").mkdir()
    run_load = partial(
        loader,
        spark,
        str(tmp_path / "stage"),
        "own",
        str(tmp_path / "store"),
        columns="id int, name string",
    )
    (tmp_path / "stage/good.csv").write_text('id,name\n1,"two\n""lines"""\n')
    run_load()
    # This file is intentionally malformed.
    (tmp_path / "stage/open.csv").write_text('id,name\n2,"AUTO\n3,b\n4,c\n')
    with pytest.raises(Exception, match="never closed in .*open.csv"):
        run_load()
    store = Store(spark, tmp_path / "store")
    assert (
        store.read("own").count()
        == store.read(loading.get_load_history_table_name("own")).count()
        == 1
    )
    with pytest.raises(Exception, match="never closed"):
        jobs.compact_staged_files(
            spark,
            str(tmp_path / "stage"),
            "own",
            str(tmp_path / "large"),
            "id int, name string",
        )


def test_load_state_considers_all_previous_listings(spark, tmp_path):
    listing_history = [
        ("same", 1, MONDAY),
        ("same", 1, WEDNESDAY),
        ("same", 1, WEDNESDAY),
        ("restored", 1, MONDAY),
        ("restored", 2, TUESDAY),
        ("restored", 1, WEDNESDAY),
        ("grown", 1, TUESDAY),
        ("grown", 2, WEDNESDAY),
        ("vanished", 1, TUESDAY),
        ("Vanished", 1, WEDNESDAY),
    ]
    data_dir = write_tables(
        tmp_path,
        staged_files=[
            (path, "f", size, MONDAY, listed_at)
            for path, size, listed_at in listing_history
        ],
    )
    assert collect_by_key(
        jobs.pending_files(spark, data_dir), "file_path", "load_state", "needs_load"
    ) == {
        "same": ("loaded", False),
        "restored": ("loaded", False),
        "grown": ("changed", True),
        "Vanished": ("new", True),
    }
    assert set(
        collect_by_key(
            jobs.pending_files(spark, data_dir, force=True), "file_path", "needs_load"
        ).values()
    ) == {True}


def test_file_size_range_bounds_are_inclusive(spark):
    sizes = [0, 100 * MB - 1, 100 * MB, 250 * MB, 250 * MB + 1]
    summary_df = listings.summarize_file_sizes(
        create_df(spark, FILES_SCHEMA, [(str(size), "f", size) for size in sizes])
    )
    assert collect_by_key(summary_df, "size_class", "file_share_pct") == {
        "too_small": 40.0,
        "in_range": 40.0,
        "too_large": 20.0,
    }


def assert_valid_bins(plan: list[dict], files: list[dict]):
    small_files = [file for file in files if file["size_bytes"] < 100 * MB]
    assert_same_rows(
        [
            {name: row[name] for name in ("file_path", "folder", "size_bytes")}
            for row in plan
        ],
        small_files,
    )
    bin_sizes_by_folder = defaultdict(lambda: defaultdict(int))
    for row in plan:
        bin_sizes_by_folder[row["folder"]][row["bin_no"]] += row["size_bytes"]
    assert all(
        row["bin_bytes"] == bin_sizes_by_folder[row["folder"]][row["bin_no"]]
        for row in plan
    )
    for bin_sizes in bin_sizes_by_folder.values():
        assert sorted(bin_sizes) == list(range(len(bin_sizes)))
        assert max(bin_sizes.values()) <= 250 * MB
        assert sum(size < 100 * MB for size in bin_sizes.values()) <= 1


def test_compaction_bins_are_valid_for_boundary_sizes_regardless_of_row_order(spark):
    rng = random.Random(5)
    boundary_sizes = [0, 1, 50 * MB - 1, 50 * MB, 75 * MB, 100 * MB - 1, 100 * MB]
    files = [("large", rng.randrange(100 * MB)) for _ in range(5000)]
    for folder_index in range(400):
        candidate_sizes = rng.sample(boundary_sizes, rng.randint(1, 3))
        files += [
            (f"folder {folder_index}", rng.choice(candidate_sizes))
            for _ in range(rng.randint(1, 15))
        ]
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(f"file {index}", *file) for index, file in enumerate(files)],
    )
    plan = collect_rows(listings.assign_compaction_bins(files_df))
    assert_valid_bins(plan, collect_rows(files_df))
    assert_same_rows(
        listings.assign_compaction_bins(files_df.orderBy("size_bytes").repartition(3)),
        plan,
    )


def test_compaction_plan_is_valid_for_sample_listings(spark, sample_dir):
    current_files_df = listings.get_current_files(
        spark.read.parquet(f"{sample_dir}/staged_files.parquet")
    )
    assert_valid_bins(
        collect_rows(jobs.compaction_plan(spark, sample_dir)),
        collect_rows(current_files_df),
    )
