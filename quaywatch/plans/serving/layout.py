"""Storage layout of the serving tables used by lookups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.plans.serving.lookups import LOOKUP_KEYS, MONEY_TOTAL_TYPE, with_pnl
from quaywatch.sources.store import Store

POSITIONS = "POSITIONS"
SECURITIES = "SECURITIES"
ACCOUNTS = "ACCOUNTS"
REQUESTS = "lookup_requests"
CLUSTERED_POSITIONS = "POSITIONS_INTERACTIVE"
CLUSTERED_SECURITIES = "SECURITIES_INTERACTIVE"


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys`` so that lookups can skip most data using Parquet statistics.

    Use a unique column as the last key so that range boundaries can split a hot key across multiple files.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_serving_tables(
    store: Store, positions: DataFrame, securities: DataFrame
) -> None:
    """Overwrite the unclustered and clustered tables together to keep each copy consistent with its source."""
    positions = with_pnl(positions)
    store.write_all(
        replace={
            POSITIONS: positions,
            SECURITIES: securities,
            CLUSTERED_POSITIONS: cluster_by_keys(
                positions, *LOOKUP_KEYS, "position_id"
            ),
            CLUSTERED_SECURITIES: cluster_by_keys(securities, "security_id"),
        }
    )


def compute_table_totals(store: Store) -> DataFrame:
    """Return each serving table's row count and, where applicable, its total unrealized P&L."""

    def summarize_table(table_name: str) -> DataFrame:
        df = store.read(table_name)
        total_pnl = (
            F.sum("unrealized_pnl") if "unrealized_pnl" in df.columns else F.lit(None)
        )
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_pnl.cast(MONEY_TOTAL_TYPE).alias("total_pnl"),
        )

    table_names = (POSITIONS, SECURITIES, CLUSTERED_POSITIONS, CLUSTERED_SECURITIES)
    return reduce(DataFrame.unionByName, map(summarize_table, table_names))
