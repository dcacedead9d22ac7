"""Entry points for generating, clustering and serving account positions."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW
from quaywatch.plans.serving import generators, layout, lookups, skipping
from quaywatch.plans.serving.mix import (
    DEFAULT_WEIGHTS,
    Weights,
    build_query_mix,
    with_query_type,
)
from quaywatch.sources.store import Store, read_current_table
from quaywatch.sources.tables import read_table
from quaywatch.sources.workspace import materialize

SEED = 42
DEFAULT_BLOCKS = 64
TODAY = NOW.date()
YESTERDAY = TODAY - timedelta(days=1)


def _read_holdings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the clustered positions and securities from ``store_dir`` if given, otherwise the input tables."""
    if store_dir:
        store = Store(spark, store_dir)
        return store.read(layout.CLUSTERED_POSITIONS), store.read(
            layout.CLUSTERED_SECURITIES
        )
    return read_table(spark, data_dir, "positions"), read_table(
        spark, data_dir, "securities"
    )


def _resolve_count(
    given: int | None,
    spark: SparkSession,
    data_dir: str,
    table: str,
    distinct: str | None = None,
) -> int:
    """Return ``given`` if set; otherwise count the input table's rows, or the unique values in column ``distinct``."""
    if given is not None:
        return given
    count_expr = F.count_distinct(distinct) if distinct else F.count("*")
    return read_table(spark, data_dir, table).select(count_expr).first()[0]


def generate_securities(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate and store a securities table. ``rows`` defaults to the input table's row count."""
    securities = generators.make_securities(
        spark, _resolve_count(rows, spark, data_dir, "securities")
    )
    return Store(spark, store_dir).replace(layout.SECURITIES, securities)


def generate_accounts(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate and store an accounts table. ``rows`` defaults to the distinct account count of the input positions."""
    accounts = generators.make_accounts(
        spark, _resolve_count(rows, spark, data_dir, "positions", "account_id")
    )
    return Store(spark, store_dir).replace(layout.ACCOUNTS, accounts)


def generate_positions(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    accounts: int | None = None,
    securities: int | None = None,
    today: date = TODAY,
    seed: int = SEED,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate and store seeded random positions. Omitted counts default to those of the input tables."""
    positions = generators.make_positions(
        spark,
        _resolve_count(rows, spark, data_dir, "positions"),
        _resolve_count(accounts, spark, data_dir, "positions", "account_id"),
        _resolve_count(securities, spark, data_dir, "securities"),
        today,
        seed,
    )
    return Store(spark, store_dir).replace(layout.POSITIONS, positions)


def generate_lookup_params(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    accounts: int | None = None,
    securities: int | None = None,
    today: date = TODAY,
    seed: int = SEED,
    weights: Weights = DEFAULT_WEIGHTS,
    point_lookups_only: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate seeded random serving requests. Omitted counts default to those of the input tables.

    Given a ``store_dir``, the requests are written there as input for the batch jobs.
    """
    mix = build_query_mix(weights, point_lookups_only)
    requests = generators.make_requests(
        spark,
        _resolve_count(rows, spark, data_dir, "lookup_requests", "request_id"),
        _resolve_count(accounts, spark, data_dir, "positions", "account_id"),
        _resolve_count(securities, spark, data_dir, "securities"),
        today,
        seed,
    )
    if store_dir:
        requests = Store(spark, store_dir).replace(layout.REQUESTS, requests)
    return with_query_type(requests, mix).drop("mix_draw")


def build_serving_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    generated: bool = False,
) -> DataFrame:
    """Write positions and securities, both unclustered and clustered by lookup key, and return per-table totals.

    Reads the input tables or, if ``generated`` is set, the generated tables in the store. Lookups that use the same
    ``store_dir`` read the clustered copies.
    """
    store = Store(spark, store_dir)
    sources = (
        map(store.read, (layout.POSITIONS, layout.SECURITIES))
        if generated
        else _read_holdings(spark, data_dir)
    )
    layout.write_serving_tables(store, *sources)
    return layout.compute_table_totals(store)


def clustered_lookup_reads(
    spark: SparkSession,
    data_dir: str,
    block_rows: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write unclustered and clustered positions, and measure how much of each table every request has to scan.

    Both use files of ``block_rows`` rows (default: 1/64 of the positions). Data skipping is measured per file.
    """
    store = Store(spark, store_dir)
    positions = read_table(spark, data_dir, "positions")
    skipping.write_blocks(
        store,
        positions,
        block_rows or max(1, math.ceil(positions.count() / DEFAULT_BLOCKS)),
    )
    block_ranges = materialize(skipping.get_block_ranges(store), "block-ranges")
    requests = read_current_table(spark, data_dir, layout.REQUESTS, store_dir)
    return skipping.measure_reads_per_request(
        store.read(layout.CLUSTERED_POSITIONS), block_ranges, requests
    )


def point_lookup(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    trade_date: date = YESTERDAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return an account's 200 largest positions on a date. Defaults to the account with the most positions."""
    positions, securities = _read_holdings(spark, data_dir, store_dir)
    account = (
        lookups.top_account_subquery(positions) if account_id is None else account_id
    )
    return lookups.get_top_positions(positions, securities, account, trade_date)


def portfolio_summary(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Aggregate an account's positions by asset class and sector. Defaults to the account with the most positions."""
    positions, securities = _read_holdings(spark, data_dir, store_dir)
    account = (
        lookups.top_account_subquery(positions) if account_id is None else account_id
    )
    return lookups.get_portfolio(positions, securities, account)


def batch_point_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run every request as a point lookup, in one pass over the positions."""
    requests = read_current_table(spark, data_dir, layout.REQUESTS, store_dir)
    return lookups.get_top_positions_per_request(
        *_read_holdings(spark, data_dir, store_dir), requests
    )


def batch_portfolio_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate every requested account by asset class and sector, in one pass over the positions."""
    requests = read_current_table(spark, data_dir, layout.REQUESTS, store_dir)
    return lookups.get_requested_portfolios(
        *_read_holdings(spark, data_dir, store_dir), requests
    )


def serve_mixed_workload(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = DEFAULT_WEIGHTS,
    point_lookups_only: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Run each request as a point lookup or portfolio aggregation, chosen by weight, and return its response totals.

    ``weights`` maps the eligible query types to their weights; a weight of None defaults to 1.
    """
    mix = build_query_mix(weights, point_lookups_only)
    requests = read_current_table(spark, data_dir, layout.REQUESTS, store_dir)
    return lookups.compute_response_totals(
        *_read_holdings(spark, data_dir, store_dir), requests, mix
    )
