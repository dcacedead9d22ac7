"""Warehouse sizes and byte units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.text import map_literals

MB = 1024**2
GB = 1024**3

# Number of files that each warehouse size can load or unload in parallel.
LOAD_THREADS = {
    "X-Small": 8,
    "Small": 16,
    "Medium": 32,
    "Large": 64,
    "X-Large": 128,
    "2X-Large": 256,
}

# Hourly credit rates for the sizes used in load tests (smallest first) and for all sizes.
CREDITS_PER_HOUR = {"X-Small": 1, "Small": 2, "Medium": 4, "Large": 8}
ALL_CREDITS_PER_HOUR = CREDITS_PER_HOUR | {"X-Large": 16, "2X-Large": 32}

# Size names as they appear in load-test tags, e.g. LOAD_TEST_XSMALL.
TAG_SIZES = ("XSMALL", "SMALL", "MEDIUM", "LARGE")


def credits_per_hour(size: Column) -> Column:
    """Return the hourly credit rate of a warehouse size, or null if it is not in ``CREDITS_PER_HOUR``."""
    return map_literals(size, CREDITS_PER_HOUR)


def size_rank(size: Column) -> Column:
    """Return the 1-based rank of a size in ``CREDITS_PER_HOUR``, or null if it is not listed."""
    return map_literals(
        size, {name: rank for rank, name in enumerate(CREDITS_PER_HOUR, 1)}
    )


def tag_size_rank(tag: Column) -> Column:
    """Return the :func:`size_rank` of the size in the third underscore-delimited part of a load-test tag."""
    size_name = F.split_part(tag, F.lit("_"), F.lit(3))
    return map_literals(
        size_name, {name: rank for rank, name in enumerate(TAG_SIZES, 1)}
    )
