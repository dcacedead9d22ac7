import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaywatch.llm.sharding import assign_shards, get_shard_id, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NUM_KEYS = 20_000


def get_shard_assignments(spark, weights) -> dict[int, int]:
    return collect_by_key(
        spark.range(NUM_KEYS).withColumn("shard", get_shard_id("id", weights)),
        "id",
        "shard",
    )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    shard_fractions = {
        shard: count / NUM_KEYS
        for shard, count in Counter(
            get_shard_assignments(spark, [1, 0, 2, 5]).values()
        ).items()
    }
    assert shard_fractions == pytest.approx({0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.01)


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    initial_assignments = get_shard_assignments(spark, [1] * 9)

    def get_reassignments(weights) -> list[tuple[int, int]]:
        return [
            (initial_assignments[key], shard)
            for key, shard in get_shard_assignments(spark, weights).items()
            if shard != initial_assignments[key]
        ]

    reassignments = get_reassignments([1] * 10)
    assert {target for _, target in reassignments} == {9} and len(
        reassignments
    ) / NUM_KEYS == pytest.approx(0.1, abs=0.01)
    assert {target for _, target in get_reassignments([3] + [1] * 8)} == {0}
    assert {source for source, _ in get_reassignments([1] * 4 + [0] + [1] * 4)} == {4}


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        get_shard_id("id", weights)


def test_slots_are_contiguous_with_hot_key_and_duplicate_or_null_ids(spark):
    rows = [
        (doc_id, "hot" if doc_id % 2 else str(doc_id), 0) for doc_id in range(900)
    ] + [(1, "hot", 0), (None, None, 0)] * 5
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, slot int", rows)
    )
    sharded_df = assign_shards(docs_df, [1] * 4, key="source")
    slots_by_shard = defaultdict(list)
    for row in collect_rows(sharded_df):
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sharded_df.where("source = 'hot'").select("shard").distinct().count() == 1
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("slot"))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )


def test_slots_are_independent_of_partitioning_and_sorted_within_files(spark, tmp_path):
    docs_df = spark.range(2000).select(F.col("id").alias("doc_id"))
    expected = collect_rows(assign_shards(docs_df, [1, 2]))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_shards(
            assign_shards(docs_df.repartition(7), [1, 2]),
            str(tmp_path / "shards"),
            rows_per_file=300,
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard", "slot"),
        expected,
    )
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert len(slots) <= 300 and slots == list(
            range(slots[0], slots[0] + len(slots))
        )
