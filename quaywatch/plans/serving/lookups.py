"""Point lookups and portfolio aggregations. Positions without a matching security are excluded.

The batch variants compute each distinct query once and join the result back to the requests, so frequently requested
accounts are not recomputed.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.operators.joins import fan_out_join, lookup_join, summarise_wanted
from quaywatch.operators.ranking import top_k, top_k_per_group
from quaywatch.plans.serving.mix import POINT_LOOKUP, with_query_type

LOOKUP_ROWS = 200
MONEY_TOTAL_TYPE = "decimal(24,2)"

LOOKUP_KEYS = ["account_id", "trade_date"]
_PORTFOLIO_GROUP_KEYS = ["account_id", "asset_class", "sector"]
_POSITION_COLUMNS = [
    "position_id",
    "account_id",
    "security_id",
    "trade_date",
    "quantity",
    "market_value",
    "cost_basis",
]
_SECURITY_COLUMNS = ["security_name", "asset_class", "sector", "cusip"]


def with_pnl(positions: DataFrame) -> DataFrame:
    """Add ``unrealized_pnl``, computed as market value minus cost basis."""
    return positions.withColumn(
        "unrealized_pnl", F.col("market_value") - F.col("cost_basis")
    )


def top_account_subquery(positions: DataFrame) -> Column:
    """Return a scalar subquery for the account with the most positions, breaking ties by lowest id."""
    position_counts = positions.groupBy("account_id").count()
    return (
        position_counts.orderBy(F.desc("count"), "account_id")
        .limit(1)
        .select("account_id")
        .scalar()
    )


def _market_value_order() -> list[Column]:
    return [F.desc_nulls_last("market_value"), F.asc("position_id")]


def _money_totals(
    market_value: str = "market_value", pnl: str = "unrealized_pnl"
) -> list[Column]:
    return [
        F.sum(market_value).cast(MONEY_TOTAL_TYPE).alias("total_market_value"),
        F.sum(pnl).cast(MONEY_TOTAL_TYPE).alias("total_pnl"),
    ]


def _select_lookup_columns(ranked_with_securities: DataFrame) -> DataFrame:
    return with_pnl(ranked_with_securities).select(
        *_POSITION_COLUMNS, "unrealized_pnl", *_SECURITY_COLUMNS, "rank_no"
    )


def _get_top_positions_per_day(
    positions: DataFrame, securities: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` positions per account and date. Security columns are omitted to reduce shuffle size."""
    return top_k_per_group(
        positions.join(securities, "security_id", "left_semi"),
        LOOKUP_KEYS,
        _market_value_order(),
        k,
    )


def _aggregate_portfolios(positions: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate each account's positions by asset class and sector."""
    avg_market_value = F.try_divide(
        F.sum("market_value").cast("double"), F.count("market_value")
    )
    return (
        with_pnl(positions.join(securities, "security_id"))
        .groupBy(*_PORTFOLIO_GROUP_KEYS)
        .agg(
            F.count("*").alias("position_count"),
            *_money_totals(),
            avg_market_value.alias("avg_position_size")
        )
    )


def _rank_portfolio_groups(portfolio_groups: DataFrame) -> DataFrame:
    order_by = [
        F.desc_nulls_last("total_market_value"),
        F.asc_nulls_last("asset_class"),
        F.asc_nulls_last("sector"),
    ]
    return portfolio_groups.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy("account_id").orderBy(*order_by)),
    )


def get_top_positions(
    positions: DataFrame,
    securities: DataFrame,
    account_id: int | Column,
    trade_date: date,
    k: int = LOOKUP_ROWS,
) -> DataFrame:
    """Return the top ``k`` positions by market value for one account and date, with security details."""
    account_positions = positions.filter(
        (F.col("account_id") == account_id) & (F.col("trade_date") == trade_date)
    )
    return _select_lookup_columns(
        top_k(
            account_positions.join(securities, "security_id"), _market_value_order(), k
        )
    )


def get_portfolio(
    positions: DataFrame, securities: DataFrame, account_id: int | Column
) -> DataFrame:
    """Aggregate one account's positions across all dates by asset class and sector, ranked by market value."""
    return _rank_portfolio_groups(
        _aggregate_portfolios(
            positions.filter(F.col("account_id") == account_id), securities
        )
    ).drop("account_id")


def get_top_positions_per_request(
    positions: DataFrame,
    securities: DataFrame,
    requests: DataFrame,
    k: int = LOOKUP_ROWS,
) -> DataFrame:
    """Return the :func:`get_top_positions` result for each request's account and date, deduplicating retries."""
    top_positions_fn = partial(_get_top_positions_per_day, securities=securities, k=k)
    ranked = summarise_wanted(
        positions, requests.select(*LOOKUP_KEYS), top_positions_fn
    )
    results = _select_lookup_columns(ranked.join(securities, "security_id"))
    distinct_requests = requests.select("request_id", *LOOKUP_KEYS).distinct()
    return fan_out_join(distinct_requests, "request_id", results, LOOKUP_KEYS).select(
        "request_id", *results.columns
    )


def get_requested_portfolios(
    positions: DataFrame, securities: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the :func:`get_portfolio` result for every requested account."""
    accounts = requests.select("account_id")
    return _rank_portfolio_groups(
        summarise_wanted(
            positions, accounts, partial(_aggregate_portfolios, securities=securities)
        )
    )


def compute_response_totals(
    positions: DataFrame,
    securities: DataFrame,
    requests: DataFrame,
    mix: Mapping[str, float],
    k: int = LOOKUP_ROWS,
) -> DataFrame:
    """Run each request as the query type selected by its ``mix_draw`` and return the result's row count and totals."""
    typed_requests = with_query_type(requests, mix).select(
        "request_id", "query_type", *LOOKUP_KEYS
    )
    is_lookup = F.col("query_type") == POINT_LOOKUP
    result_rows = F.count("*").alias("result_rows")

    def compute_lookup_totals(requested_positions: DataFrame) -> DataFrame:
        return (
            with_pnl(_get_top_positions_per_day(requested_positions, securities, k))
            .groupBy(*LOOKUP_KEYS)
            .agg(result_rows, *_money_totals())
        )

    def compute_portfolio_totals(requested_positions: DataFrame) -> DataFrame:
        portfolio_groups = _aggregate_portfolios(requested_positions, securities)
        return portfolio_groups.groupBy("account_id").agg(
            result_rows, *_money_totals("total_market_value", "total_pnl")
        )

    lookup_results = summarise_wanted(
        positions,
        typed_requests.filter(is_lookup).select(*LOOKUP_KEYS),
        compute_lookup_totals,
    )
    portfolio_results = summarise_wanted(
        positions,
        typed_requests.filter(~is_lookup).select("account_id"),
        compute_portfolio_totals,
    )
    # Portfolio aggregations span all dates, so their trade_date join key is null on both sides.
    results = lookup_results.unionByName(portfolio_results, allowMissingColumns=True)
    distinct_requests = typed_requests.withColumn(
        "trade_date", F.when(is_lookup, F.col("trade_date"))
    ).distinct()
    return (
        lookup_join(distinct_requests, results, LOOKUP_KEYS)
        .drop(*LOOKUP_KEYS)
        .fillna({"result_rows": 0})
    )
