import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.sources.csv_files import read_csv, write_csv
from quaywatch.sources.stage import list_files, overwrite_stage, get_stage_folders
from quaywatch.sources.store import Store
from quaywatch.sources.versions import ConcurrentWriteError
from quaywatch.sources.workspace import get_shared_folder
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    settings,
)


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def create_failing_df(spark):
    return spark.range(10).select(
        F.when(F.col("id") < 9, F.col("id"))
        .otherwise(F.raise_error("broken"))
        .alias("id")
    )


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    alphabet = "\",\\\r\n #\0N\N{ZERO WIDTH NO-BREAK SPACE}\N{WRENCH}\t'"
    texts = [None, "x" * 300_000] + [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    df = create_df(
        spark,
        "first string, id int, last string",
        [(text, index, text) for index, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


@pytest.mark.parametrize("cap", [None, 300])
def test_csv_round_trip_preserves_extreme_values(spark, tmp_path, cap):
    schema = "ratio double, credits decimal(18,9), at timestamp_ntz, day date, flag boolean, count bigint"
    rows = [
        (
            0.1 + 0.2,
            Decimal("0.000000001"),
            datetime(2026, 3, 8, 2, 30, 0, 1),
            date(1, 1, 1),
            True,
            -(2**63),
        ),
        (
            -1.7976931348623157e308,
            Decimal("-999999999.999999999"),
            datetime.max,
            date.max,
            False,
            0,
        ),
        (
            float("inf"),
            Decimal("0E-9"),
            datetime(1500, 1, 1),
            date(1582, 10, 10),
            None,
            None,
        ),
        (float("-inf"), None, None, None, None, 1),
        (float("nan"), None, None, None, None, 2),
        (None,) * 6,
    ]
    df = create_df(spark, schema, rows)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_csv(df, str(tmp_path), max_file_bytes=cap)
        assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_files_approach_but_never_exceed_max_file_size(spark, tmp_path):
    rng, max_file_bytes = random.Random(1), 20_000
    texts = [
        '"é' * (4000 if index % 500 == 0 else rng.randint(0, 40))
        for index in range(30_000)
    ]
    df = create_df(spark, "id int, text string", enumerate(texts)).repartition(2)
    write_csv(df, str(tmp_path), max_file_bytes=max_file_bytes)
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.csv.gz")
    ]
    assert all(
        content.startswith(b"id,text\n") and len(content) <= max_file_bytes
        for content in contents
    )
    assert sum(map(len, contents)) / len(contents) > 0.7 * max_file_bytes
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_row_exceeding_max_file_size_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit"):
        write_csv(
            create_df(spark, "id int, text string", [(1, "x" * 200)]),
            str(tmp_path),
            max_file_bytes=100,
        )


@pytest.mark.parametrize(
    "content", ["id,n\n1,x\n", "id,n\n1\n", "id,n\n1,2,3\n", "n,id\n1,2\n"]
)
def test_read_csv_fails_on_malformed_files(spark, tmp_path, content):
    # The contents are intentionally malformed.
    (tmp_path / "data.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int, n int")).collect()


def test_read_csv_fails_on_truncated_file_even_with_ignore_corrupt_files(
    spark, tmp_path
):
    # The file is intentionally truncated.
    (tmp_path / "data.csv.gz").write_bytes(gzip.compress(b"id\n1\n2\n")[:-10])
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Exception, match="FAILED_READ"
    ):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int")).collect()


def test_read_csv_accepts_crlf_and_case_insensitive_headers(spark, tmp_path):
    (tmp_path / "ours.csv").write_bytes(b"id,name\n1,a\n")
    (tmp_path / "theirs.csv").write_bytes(b'ID,Name\r\n2,b\r\n3,"c\nd"\r\n')
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id int, name string"))
    assert collect_by_key(df, "id", "name") == {1: "a", 2: "b", 3: "c\nd"}


@pytest.mark.parametrize(("cap", "files"), [(10_000, 1), (1000, 3)])
def test_small_table_is_split_only_if_it_exceeds_max_file_size(
    spark, tmp_path, cap, files
):
    spark.range(100).coalesce(1).write.parquet(str(tmp_path / "a table"))
    write_csv(
        spark.read.parquet(str(tmp_path / "a table")),
        str(tmp_path / "csv"),
        max_file_bytes=cap,
    )
    assert len(list(tmp_path.rglob("*.csv.gz"))) == files


@pytest.mark.parametrize("input_files", [1, 40])
def test_unload_writes_flat_directory_regardless_of_input_file_count(
    spark, tmp_path, input_files
):
    spark.range(0, 2000, 1, input_files).withColumn("a.b", F.hex("id")).write.parquet(
        str(tmp_path / "table")
    )
    write_csv(
        spark.read.parquet(str(tmp_path / "table")),
        str(tmp_path / "csv"),
        max_file_bytes=5000,
    )
    assert all(path.is_file() for path in (tmp_path / "csv").iterdir())
    csv_df = spark.read.csv(str(tmp_path / "csv"), header=True)
    assert csv_df.columns == ["id", "a.b"] and csv_df.count() == 2000


def test_null_that_would_serialize_as_blank_line_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        write_csv(create_df(spark, "id int", [(1,), (None,)]), str(tmp_path))


def test_overwrite_stage_replaces_files_only_on_success(spark, tmp_path):
    stage_dir = str(tmp_path / "stage [1]")
    schema = spark.range(0).schema
    overwrite_stage(spark.range(5), stage_dir)
    overwrite_stage(spark.range(2), stage_dir)
    with pytest.raises(Exception, match="broken"):
        overwrite_stage(create_failing_df(spark), stage_dir)
    assert ids(read_csv(spark, get_stage_folders(spark, stage_dir), schema)) == [0, 1]


def test_list_files_returns_sizes_and_utc_times_regardless_of_session_time_zone(
    spark, tmp_path
):
    file = tmp_path / "a b.csv"
    file.write_text("id\n1\n")
    (tmp_path / "_SUCCESS").write_text("done")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        [file_info] = collect_rows(list_files(spark, str(tmp_path)))
    assert file_info["file_path"].endswith(str(file)) and file_info["size_bytes"] == 5
    assert (
        file_info["modified_at"] - datetime(1970, 1, 1)
    ).total_seconds() == pytest.approx(file.stat().st_mtime, abs=1)


def test_replacing_table_from_itself_preserves_earlier_snapshots(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    store.replace("numbers", snapshot_df.select((F.col("id") + 10).alias("id")))
    assert ids(store.append("numbers", spark.range(1))) == [0]
    assert ids(snapshot_df) == [0, 1]
    assert ids(Store(spark, tmp_path).read("numbers")) == [0, 10, 11]
    assert len(store.unused_folders()) == 1 and Path(store.unused_folders()[0]).exists()


def test_upserts_write_incrementally_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quaywatch.sources.store.MAX_PENDING_UPSERTS", 3)
    initial_df = create_df(
        spark, "settings", [("a", "start", None), ("b", "start", None)]
    )
    rows_on_disk = []
    for value in ("one", "two", "three"):
        Store(spark, tmp_path, {"settings": initial_df}).upsert(
            "settings", create_df(spark, "settings", [("a", value, None)])
        )
        table_df = Store(spark, tmp_path).read("settings")
        assert collect_by_key(table_df, "setting_key", "setting_value") == {
            "a": value,
            "b": "start",
        }
        rows_on_disk.append(spark.read.parquet(*table_df.inputFiles()).count())
    assert rows_on_disk == [3, 4, 2]


def test_append_with_new_column_evolves_schema(spark, tmp_path):
    store = Store(spark, tmp_path, {"numbers": spark.range(1)})
    store.append("numbers", create_df(spark, "note string, id bigint", [("new", 1)]))
    assert_same_rows(
        store.read("numbers"), [{"id": 0, "note": None}, {"id": 1, "note": "new"}]
    )


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write_all(replace={"left": spark.range(1), "right": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        store.write_all(
            replace={"left": spark.range(5)}, append={"right": create_failing_df(spark)}
        )
    for reader in (store, Store(spark, tmp_path)):
        assert ids(reader.read("left")) == ids(reader.read("right")) == [0]


def test_conflicting_write_is_rejected_and_succeeds_after_refresh(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append("numbers", spark.range(5, 6))
    second_writer.refresh()
    second_writer.append("numbers", spark.range(5, 6))
    assert ids(Store(spark, tmp_path).read("numbers")) == [0, 5]


def test_writes_to_different_tables_do_not_conflict(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    for index in range(11):
        first_writer.create(f"table{index}", spark.range(0).schema)
    second_writer.append("numbers", spark.range(1))
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.has("table10") and ids(reopened_store.read("numbers")) == [0]


def test_initial_rows_are_ignored_once_table_is_written(spark, tmp_path):
    Store(spark, tmp_path, {"numbers": spark.range(2)}).append(
        "numbers", spark.range(7, 8)
    )
    assert ids(
        Store(spark, tmp_path, {"numbers": spark.range(50)}).read("numbers")
    ) == [0, 1, 7]


def test_append_with_incompatible_schema_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.create("numbers", spark.range(0).schema)
    with pytest.raises(ValueError, match="has the columns"):
        store.append("numbers", spark.range(1).select(F.col("id").cast("string")))


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
