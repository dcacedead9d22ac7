"""Running benchmark metrics aggregated from a stream of call records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quaywatch.plans.benchmarks.calls import (
    LEVEL_KEYS_BY_NAME,
    normalize_records,
    successful_latency,
)
from quaywatch.sources.store import Store

PROGRESS_TABLE = "benchmark_progress"


def create_progress_writer(records: DataFrame, store: Store) -> DataStreamWriter:
    """Create a writer that maintains cumulative call, failure and latency metrics per level.

    The stream holds one state row per level and has no watermark, so late calls are never dropped. Each micro-batch
    contains the new totals for the levels that changed, which makes the upsert idempotent.
    """
    level_metrics = (
        normalize_records(records)
        .groupBy(*LEVEL_KEYS_BY_NAME)
        .agg(
            F.count_if("success").alias("succeeded"),
            F.count_if(~F.col("success")).alias("failed"),
            F.avg(successful_latency()).alias("avg_ms"),
            F.max(successful_latency()).alias("max_ms"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        store.upsert(PROGRESS_TABLE, batch_df)

    return level_metrics.writeStream.outputMode("update").foreachBatch(upsert_batch)
