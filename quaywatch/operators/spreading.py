"""Repartitioning to increase parallelism for inputs with few files.

Spark sizes tasks by bytes on disk, which is a poor estimate of the cost of parsing or compressing text. Large inputs
already have enough parallelism and are never shuffled here.
"""

from pyspark.sql import DataFrame

from quaywatch.functions.sizes import MB
from quaywatch.sources.filesystem import get_small_input_bytes

_MIN_BYTES_PER_TASK = MB // 4


def _repartition_if_small(df: DataFrame, threshold_bytes_per_core: int) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores,
        (get_small_input_bytes(df, threshold_bytes_per_core) or 0)
        // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition inputs smaller than one full split per core, since searching text costs far more than a shuffle."""
    return _repartition_if_small(df, 128 * MB)


def repartition_for_writing(df: DataFrame) -> DataFrame:
    """Repartition only inputs too small for Spark to split, since writing CSV costs little more than a shuffle."""
    return _repartition_if_small(df, 8 * MB)
