import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywatch.plans.serving import generators, jobs, layout
from quaywatch.plans.serving.mix import POINT_LOOKUP, PORTFOLIO_AGG, build_query_mix
from quaywatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    collect_rows,
    settings,
    table_rows,
    write_tables,
)

DAY = date(2026, 3, 31)


@pytest.fixture
def holdings(tmp_path):
    positions = [
        (position_id, 1, 1, DAY, 1, Decimal(5), Decimal(2))
        for position_id in range(1, 251)
    ]
    positions += [
        (300, 1, 99, DAY, 1, Decimal(1000), Decimal(0)),
        (301, 1, None, DAY, 1, Decimal(1000), Decimal(0)),
        (302, 1, 2, DAY, 1, Decimal(9), None),
        (303, 1, 2, DAY - timedelta(days=1), 1, Decimal(1), Decimal(1)),
        (304, 2, 2, DAY, None, None, Decimal(1)),
    ]
    requests = [
        (1, 1, DAY, 70.0),
        (1, 1, DAY, 70.0),
        (2, 1, DAY, 70.5),
        (3, 2, DAY, 0.0),
        (4, 7, DAY, 99.0),
    ]
    securities = [
        (1, "c1", "One", "EQUITY", "ENERGY", "USD"),
        (2, "c2", None, None, None, None),
    ]
    return write_tables(
        tmp_path / "data",
        positions=positions,
        securities=securities,
        lookup_requests=requests,
    )


def test_point_lookup_drops_unmatched_securities_before_limit_and_breaks_ties_by_id(
    spark, holdings
):
    ranks = collect_by_key(jobs.point_lookup(spark, holdings), "rank_no", "position_id")
    assert ranks == dict(enumerate([302, *range(1, 200)], 1))


def test_point_lookup_pushes_down_filters_and_avoids_shuffle(spark, holdings):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            jobs.point_lookup(spark, holdings, account_id=2, trade_date=DAY)
        )
    assert "EqualTo(account_id,2)" in plan and "EqualTo(trade_date,2026-03-31)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange hashpartitioning" not in plan


def test_portfolio_summary_keeps_null_group_and_ignores_null_amounts(spark, holdings):
    columns = (
        "asset_class",
        "position_count",
        "total_market_value",
        "total_pnl",
        "avg_position_size",
        "rank_no",
    )
    assert collect_by_key(jobs.portfolio_summary(spark, holdings), *columns) == {
        "EQUITY": (250, 1250, 750, 5.0, 1),
        None: (2, 10, 0, 5.0, 2),
    }
    assert collect_by_key(
        jobs.portfolio_summary(spark, holdings, account_id=2), *columns
    ) == {None: (1, None, None, None, 1)}


def test_lookup_read_metrics_match_brute_force_block_pruning(spark, sample_dir):
    position_rows = table_rows(sample_dir, "positions")
    positions = [
        (row["account_id"], row["trade_date"], row["position_id"])
        for row in position_rows
    ]
    block_size = math.ceil(len(positions) / 64)
    match_counts = Counter(position[:2] for position in positions)
    requests = {
        row["request_id"]: row for row in table_rows(sample_dir, "lookup_requests")
    }
    expected = []
    for table_name, sort_key in (
        (layout.POSITIONS, lambda position: position[2]),
        (layout.CLUSTERED_POSITIONS, None),
    ):
        rows = sorted(positions, key=sort_key)
        blocks = [
            list(map(sorted, zip(*rows[start : start + block_size])))
            for start in range(0, len(rows), block_size)
        ]
        for request_id, request in requests.items():
            account, day = request["account_id"], request["trade_date"]
            scanned_sizes = [
                len(ids)
                for ids, days, _ in blocks
                if ids[0] <= account <= ids[-1] and days[0] <= day <= days[-1]
            ]
            assert (
                table_name == layout.POSITIONS
                or sum(scanned_sizes) <= match_counts[account, day] + 4 * block_size
            )
            metrics = (
                match_counts[account, day],
                len(scanned_sizes),
                sum(scanned_sizes),
                100 * sum(scanned_sizes) / len(rows),
            )
            expected.append((request_id, table_name, len(rows), len(blocks), *metrics))
    actual = collect_rows(jobs.clustered_lookup_reads(spark, sample_dir))
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_mixed_workload(spark, holdings):
    result_df = jobs.serve_mixed_workload(spark, holdings)
    assert collect_by_key(result_df, "request_id", *result_df.columns[1:]) == {
        1: (POINT_LOOKUP, 200, Decimal(1004), Decimal(597)),
        2: (PORTFOLIO_AGG, 2, Decimal(1260), Decimal(750)),
        3: (POINT_LOOKUP, 1, None, None),
        4: (PORTFOLIO_AGG, 0, None, None),
    }
    lookups_only_df = jobs.serve_mixed_workload(
        spark, holdings, point_lookups_only=True
    )
    assert collect_by_key(lookups_only_df, "request_id", "result_rows") == {
        1: 200,
        2: 200,
        3: 1,
        4: 0,
    }


def test_query_mix_defaults_missing_weight_to_one():
    assert build_query_mix({POINT_LOOKUP: None, PORTFOLIO_AGG: 3}) == {
        POINT_LOOKUP: 1,
        PORTFOLIO_AGG: 3,
    }


@pytest.mark.parametrize(
    "weights",
    [{PORTFOLIO_AGG: 1}, {POINT_LOOKUP: 0}, {POINT_LOOKUP: -1}, {"SCAN": 1}, {}],
)
def test_query_mix_without_selectable_query_type_is_rejected(weights):
    with pytest.raises(ValueError):
        build_query_mix(weights, point_lookups_only=True)


def test_serving_table_rebuild_is_idempotent_and_lookups_match_source(
    spark, holdings, tmp_path
):
    store_dir = str(tmp_path / "store")
    first_build_rows = collect_rows(
        jobs.build_serving_tables(spark, holdings, store_dir)
    )
    assert_same_rows(
        jobs.build_serving_tables(spark, holdings, store_dir), first_build_rows
    )
    assert_same_rows(
        jobs.batch_point_lookup(spark, holdings, store_dir),
        jobs.batch_point_lookup(spark, holdings),
    )


def test_generated_tables_are_clustered_and_serve_generated_requests(spark, tmp_path):
    store_dir = str(tmp_path)
    cardinalities = {"accounts": 5, "securities": 3}
    jobs.generate_securities(spark, "unused", 3, store_dir)
    positions_df = jobs.generate_positions(
        spark, "unused", 2000, **cardinalities, store_dir=store_dir
    )
    requests = collect_by_key(
        jobs.generate_lookup_params(
            spark, "unused", 50, **cardinalities, store_dir=store_dir
        ),
        "request_id",
    )
    jobs.build_serving_tables(spark, "unused", store_dir, generated=True)
    position_counts = Counter(
        (row["account_id"], row["trade_date"]) for row in collect_rows(positions_df)
    )

    def get_expected_result(request: dict) -> tuple:
        query_type = request["query_type"]
        return query_type, (
            position_counts[request["account_id"], request["trade_date"]]
            if query_type == POINT_LOOKUP
            else 3
        )

    result_df = jobs.serve_mixed_workload(spark, "unused", store_dir=store_dir)
    expected = {
        request_id: get_expected_result(request)
        for request_id, request in requests.items()
    }
    assert (
        collect_by_key(result_df, "request_id", "query_type", "result_rows") == expected
    )


def test_clustering_splits_skewed_account_across_non_overlapping_files(spark, tmp_path):
    generated_df = generators.make_positions(spark, 30_000, 100, 10, DAY, seed=1).drop(
        "unrealized_pnl"
    )
    is_hot_key = F.col("position_id") % 2 == 0
    skewed_df = generated_df.withColumns(
        {
            "account_id": F.when(is_hot_key, 50).otherwise(F.col("account_id")),
            "trade_date": F.lit(DAY),
        }
    )
    store = Store(spark, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout.write_serving_tables(
            store, skewed_df, generators.make_securities(spark, 10)
        )
    grouped_by_file = store.read(layout.CLUSTERED_POSITIONS).groupBy(
        "_metadata.file_path"
    )
    file_stats = sorted(
        row[1:]
        for row in grouped_by_file.agg(
            F.min("account_id"), F.max("account_id"), F.count("*")
        ).collect()
    )
    assert (
        len(file_stats) > 4 and max(row_count for _, _, row_count in file_stats) < 7500
    )
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )


def to_numeric_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array(
        [
            (
                row[column].toordinal()
                if isinstance(row[column], date)
                else float(row[column])
            )
            for row in rows
        ]
    )


def assert_uniform_and_independent(rows: list[dict], ranges: dict):
    columns = [to_numeric_array(rows, name) for name in ranges]
    for values, (low, high) in zip(columns, ranges.values()):
        assert low <= values.min() and values.max() <= high
        assert abs(values.mean() - (low + high) / 2) < 4 * (high - low) / math.sqrt(
            12 * len(rows)
        )
    assert np.abs(np.corrcoef(columns) - np.eye(len(columns))).max() < 4 / math.sqrt(
        len(rows)
    )


def test_generated_positions_match_input_cardinalities_and_are_uniform(
    spark, sample_dir
):
    source_rows = table_rows(sample_dir, "positions")
    rows = collect_rows(jobs.generate_positions(spark, sample_dir))
    assert sorted(row["position_id"] for row in rows) == list(
        range(1, len(source_rows) + 1)
    )
    assert all(
        row["unrealized_pnl"] == row["market_value"] - row["cost_basis"] for row in rows
    )
    assert len({row["trade_date"] for row in rows}) == 91
    ranges = {
        "account_id": (1, len({row["account_id"] for row in source_rows})),
        "security_id": (1, len(table_rows(sample_dir, "securities"))),
        "trade_date": (date(2026, 1, 1).toordinal(), date(2026, 4, 1).toordinal()),
        "quantity": (1, 10_000),
        "market_value": (1, 10_000),
        "cost_basis": (0.8, 9000),
    }
    assert_uniform_and_independent(rows, ranges)


def test_generated_requests_are_uniform_and_match_query_mix(spark, sample_dir):
    rows = collect_rows(
        jobs.generate_lookup_params(
            spark, sample_dir, rows=40_000, accounts=500, securities=70
        )
    )
    date_range = (date(2026, 1, 2).toordinal(), date(2026, 4, 1).toordinal())
    assert_uniform_and_independent(
        rows, {"account_id": (1, 500), "security_id": (1, 70), "trade_date": date_range}
    )
    assert all(
        row["start_date"] == row["trade_date"] == row["end_date"] - timedelta(days=30)
        for row in rows
    )
    assert np.mean(
        [row["query_type"] == POINT_LOOKUP for row in rows]
    ) == pytest.approx(0.7, abs=0.01)
    request_ids = {
        row["request_id"] for row in table_rows(sample_dir, "lookup_requests")
    }
    assert jobs.generate_lookup_params(spark, sample_dir).count() == len(request_ids)


def test_generated_row_depends_only_on_id_and_seed(spark):
    def collect_first_hundred(row_count, seed):
        positions_df = generators.make_positions(spark, row_count, 50, 50, DAY, seed)
        return collect_by_key(positions_df.filter("position_id <= 100"), "position_id")

    assert (
        collect_first_hundred(100, seed=1)
        == collect_first_hundred(50_000, seed=1)
        != collect_first_hundred(100, seed=2)
    )
