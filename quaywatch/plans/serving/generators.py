"""Benchmark data generators. Each row is derived from its id, so generation is deterministic and needs no shuffle."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.draws import RandomStreams, round_robin
from quaywatch.plans.serving.lookups import with_pnl

# Values assigned round-robin to generated securities and accounts.
ASSET_CLASSES = ("EQUITY", "FIXED_INCOME", "ALTERNATIVES", "CASH", "DERIVATIVES")
SECTORS = (
    "TECHNOLOGY",
    "HEALTHCARE",
    "FINANCIALS",
    "ENERGY",
    "CONSUMER",
    "INDUSTRIALS",
    "UTILITIES",
    "REAL_ESTATE",
    "MATERIALS",
    "TELECOM",
    "STAPLES",
)
CURRENCIES = ("USD", "EUR", "GBP")
ACCOUNT_TYPES = ("INSTITUTIONAL", "RETAIL", "PENSION", "ENDOWMENT")
ACCOUNT_STATUSES = ("ACTIVE", "ACTIVE", "DORMANT")

# Inclusive bounds for random values, and the length of a request's date range in days.
POSITION_AGE_DAYS = (0, 90)
QUANTITY = (1, 10_000)
MARKET_VALUE_CENTS = (100, 1_000_000)
COST_BASIS_CENTS = (80, 900_000)
REQUEST_AGE_DAYS = (0, 89)
REQUEST_PERIOD_DAYS = 30

# About one well-sized Parquet file per task.
_ROWS_PER_TASK = 5_000_000


def _ids(spark: SparkSession, num_rows: int, id_col: str) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(id_col)


def _format_id(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number``, zero-padded to at least ``width`` digits."""
    number_str = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(number_str)), number_str
    )


def _days_before(today: date, days: Column) -> Column:
    return F.date_sub(F.lit(today), days.cast("int"))


def _cents_to_dollars(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") * Decimal("0.01")).cast("decimal(12,2)")


def _validate_dimension_counts(num_rows: int, accounts: int, securities: int) -> None:
    if num_rows and min(accounts, securities) < 1:
        raise ValueError(
            "at least one account and one security are needed to draw from"
        )


def make_securities(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate securities 1 to ``num_rows``, evenly distributed across asset classes, sectors and currencies."""
    security_id = F.col("security_id")
    return _ids(spark, num_rows, "security_id").withColumns(
        {
            "cusip": _format_id("SEC-", security_id, 8),
            "security_name": _format_id("Security ", security_id, 1),
            "asset_class": round_robin(security_id, ASSET_CLASSES),
            "sector": round_robin(security_id, SECTORS),
            "currency": round_robin(security_id, CURRENCIES),
        }
    )


def make_accounts(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate accounts 1 to ``num_rows``, evenly distributed across types. Every third account is dormant."""
    account_id = F.col("account_id")
    return _ids(spark, num_rows, "account_id").withColumns(
        {
            "account_number": _format_id("ACCT-", account_id, 10),
            "account_type": round_robin(account_id, ACCOUNT_TYPES),
            "status": round_robin(account_id, ACCOUNT_STATUSES),
        }
    )


def make_positions(
    spark: SparkSession,
    num_rows: int,
    accounts: int,
    securities: int,
    today: date,
    seed: int,
) -> DataFrame:
    """Generate positions 1 to ``num_rows`` with uniform, independent accounts, securities, recent dates and amounts."""
    _validate_dimension_counts(num_rows, accounts, securities)
    rng = RandomStreams("position_id", seed)
    positions = _ids(spark, num_rows, "position_id").withColumns(
        {
            "account_id": rng.between("holder", 1, accounts),
            "security_id": rng.between("holding", 1, securities),
            "trade_date": _days_before(today, rng.between("age", *POSITION_AGE_DAYS)),
            "quantity": rng.between("quantity", *QUANTITY).cast("int"),
            "market_value": _cents_to_dollars(
                rng.between("market value", *MARKET_VALUE_CENTS)
            ),
            "cost_basis": _cents_to_dollars(
                rng.between("cost basis", *COST_BASIS_CENTS)
            ),
        }
    )
    return with_pnl(positions)


def make_requests(
    spark: SparkSession,
    num_rows: int,
    accounts: int,
    securities: int,
    today: date,
    seed: int,
) -> DataFrame:
    """Generate requests 1 to ``num_rows`` with uniform parameters and a ``mix_draw`` that selects the query type."""
    _validate_dimension_counts(num_rows, accounts, securities)
    rng = RandomStreams("request_id", seed)
    trade_date = _days_before(today, rng.between("asked age", *REQUEST_AGE_DAYS))
    return _ids(spark, num_rows, "request_id").withColumns(
        {
            "account_id": rng.between("asked account", 1, accounts),
            "security_id": rng.between("asked security", 1, securities),
            "trade_date": trade_date,
            "start_date": trade_date,
            "end_date": F.date_add(trade_date, REQUEST_PERIOD_DAYS),
            "mix_draw": rng.percentage("kind"),
        }
    )
