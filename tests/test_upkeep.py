import pytest

from quaywatch.plans.upkeep import jobs
from quaywatch.sources.schemas import REGISTRY
from quaywatch.sources.store import Store
from tests.support import collect_by_key, create_df, make_notice


def test_compaction_preserves_rows_and_marks_old_folders_unused(spark, tmp_path):
    store = Store(spark, tmp_path)
    for _ in range(3):
        store.append("numbers", spark.range(10))
    assert collect_by_key(
        jobs.compact_table(spark, store.root, "numbers"), "table_name", "row_count"
    ) == {"numbers": 30}
    assert len(jobs.stored_table(spark, store.root, "numbers").inputFiles()) == 1
    assert jobs.unused_folders(spark, store.root).count() == 3


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table nothing"):
        jobs.stored_table(spark, str(tmp_path), "nothing")


def test_clear_tracker_preserves_unrelated_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write_all(
        {
            REGISTRY: create_df(spark, REGISTRY, [make_notice("b/1")]),
            "numbers": spark.range(2),
        }
    )
    assert (
        collect_by_key(
            jobs.clear_tracker(spark, store.root), "table_name", "row_count"
        )[REGISTRY]
        == 0
    )
    assert jobs.stored_table(spark, store.root, "numbers").count() == 2


def test_appended_folders_merge_in_tiers_across_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quaywatch.sources.store.FOLDERS_PER_MERGE", 3)
    base_files = (
        Store(spark, tmp_path).replace("numbers", spark.range(-1, 0)).inputFiles()
    )
    folder_counts = []
    for row_id in range(10):
        appended_df = Store(spark, tmp_path).append(
            "numbers", spark.range(row_id, row_id + 1)
        )
        assert list(collect_by_key(appended_df, "id")) == [row_id]
        table_df = jobs.stored_table(spark, str(tmp_path), "numbers")
        folder_counts.append(
            len({file.rpartition("/")[0] for file in table_df.inputFiles()})
        )
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert sorted(collect_by_key(table_df, "id")) == list(range(-1, 10)) and set(
        base_files
    ) <= set(table_df.inputFiles())


def test_append_merging_preserves_new_columns_and_resets_after_replace(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quaywatch.sources.store.FOLDERS_PER_MERGE", 2)
    store = Store(spark, tmp_path)
    store.append("numbers", spark.range(7, 8))
    base_files = store.replace("numbers", spark.range(1)).inputFiles()
    store.append("numbers", spark.range(1, 2))
    store.append("numbers", create_df(spark, "id long, name string", [(2, "two")]))
    assert collect_by_key(store.read("numbers"), "id", "name") == {
        0: None,
        1: None,
        2: "two",
    }
    assert set(base_files) <= set(store.read("numbers").inputFiles())
