"""File size reports and load plans computed from stage listings, without reading file contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.numbers import divide_half_up, percent, int_divide
from quaywatch.functions.sizes import GB, LOAD_THREADS, MB
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import add_bucketed_prefix_sum

# Target compressed file size range for parallel loads, and typical file size caps for unloads.
MIN_TARGET_FILE_BYTES = 100 * MB
MAX_TARGET_FILE_BYTES = 250 * MB
DEFAULT_FILE_SIZE_CAPS_MB = (16, 1024)

_BUCKETS_PER_FOLDER = 1024


def _in_latest_listing(listings: DataFrame) -> Column:
    return F.col("listed_at") == listings.select(F.max("listed_at")).scalar()


def get_current_files(listings: DataFrame) -> DataFrame:
    """Return the distinct files in the latest listing."""
    return (
        listings.filter(_in_latest_listing(listings))
        .select("file_path", "folder", "size_bytes")
        .distinct()
    )


def classify_load_states(listings: DataFrame, force: bool = False) -> DataFrame:
    """Classify each current file as 'new', 'changed' or 'loaded', assuming previously listed versions were loaded."""
    is_current = F.col("is_current")
    was_loaded = F.col("was_loaded")
    file_versions = (
        listings.withColumn("is_current", _in_latest_listing(listings))
        .groupBy("file_path", "size_bytes", "modified_at")
        .agg(
            F.max(F.when(is_current, F.col("folder"))).alias("folder"),
            F.bool_or(~is_current).alias("was_loaded"),
        )
    )
    current_version = F.max(
        F.when(
            F.col("folder").isNotNull(), F.struct("folder", "size_bytes", was_loaded)
        )
    )
    current_files = (
        file_versions.groupBy("file_path")
        .agg(
            current_version.alias("current"), F.bool_or(was_loaded).alias("was_listed")
        )
        .filter(F.col("current").isNotNull())
        .select("file_path", "current.*", "was_listed")
    )
    state = (
        F.when(was_loaded, "loaded")
        .when(F.col("was_listed"), "changed")
        .otherwise("new")
    )
    return current_files.select(
        "file_path",
        "folder",
        "size_bytes",
        state.alias("load_state"),
        (F.lit(force) | ~was_loaded).alias("needs_load"),
    )


def _aggregate_by_folder(files: DataFrame) -> DataFrame:
    return files.groupBy("folder").agg(
        F.count("*").alias("num_files"), F.sum("size_bytes").alias("total_bytes")
    )


def _explode_warehouse_sizes(folder_stats: DataFrame) -> DataFrame:
    threads_by_size = F.map_from_arrays(
        F.lit(list(LOAD_THREADS)), F.lit(list(LOAD_THREADS.values()))
    )
    return folder_stats.select(
        "*", F.explode(threads_by_size).alias("warehouse_size", "threads")
    )


def compute_folder_stats(files: DataFrame) -> DataFrame:
    """Compute the file count, average file size and total size of each folder."""
    return _aggregate_by_folder(files).withColumns(
        {
            "avg_file_size_mb": divide_half_up(
                F.col("total_bytes"), F.col("num_files") * MB, 1
            ),
            "total_compressed_gb": divide_half_up(F.col("total_bytes"), GB, 2),
        }
    )


def summarize_file_sizes(files: DataFrame) -> DataFrame:
    """Compute the count, total size and percentage of each folder's files that are too small, in range or too large."""
    size = F.col("size_bytes")
    size_classes = {
        "too_small": size < MIN_TARGET_FILE_BYTES,
        "in_range": size.between(MIN_TARGET_FILE_BYTES, MAX_TARGET_FILE_BYTES),
        "too_large": size > MAX_TARGET_FILE_BYTES,
    }
    class_stats = [
        F.struct(
            F.lit(name).alias("size_class"),
            F.count_if(condition).alias("num_files"),
            F.sum(F.when(condition, size)).alias("total_bytes"),
            percent(F.count_if(condition), F.count("*")).alias("file_share_pct"),
        )
        for name, condition in size_classes.items()
    ]
    folder_stats = files.groupBy("folder").agg(F.array(*class_stats).alias("tallies"))
    return folder_stats.select("folder", F.inline("tallies")).filter(
        F.col("num_files") > 0
    )


def estimate_unload_files(
    files: DataFrame, caps_mb: Sequence[int] = DEFAULT_FILE_SIZE_CAPS_MB
) -> DataFrame:
    """Estimate the unload file count per folder, warehouse size and size cap, assuming an even split across threads."""
    bytes_per_wave = F.col("threads").cast("bigint") * F.col("max_file_mb") * MB
    files_per_thread = int_divide(
        F.col("total_bytes") + bytes_per_wave - 1, bytes_per_wave
    )
    return (
        _explode_warehouse_sizes(_aggregate_by_folder(files))
        .withColumn("max_file_mb", F.explode(F.lit(list(caps_mb))))
        .select(
            "folder",
            "warehouse_size",
            "max_file_mb",
            "threads",
            "total_bytes",
            (F.col("total_bytes") / MB / F.col("threads")).alias("mb_per_thread"),
            files_per_thread.alias("files_per_thread"),
            (files_per_thread * F.col("threads")).alias("total_files"),
        )
    )


def compute_thread_utilisation(files: DataFrame) -> DataFrame:
    """Count busy and idle load threads per folder and warehouse size. Each thread loads one file at a time."""
    busy_threads = F.least("num_files", "threads").cast("int")
    return _explode_warehouse_sizes(_aggregate_by_folder(files)).select(
        "folder",
        "warehouse_size",
        "threads",
        "num_files",
        busy_threads.alias("busy_threads"),
        (F.col("threads") - busy_threads).alias("idle_threads"),
        (busy_threads / F.col("threads")).alias("utilisation"),
    )


def assign_compaction_bins(
    files: DataFrame, min_bytes: int = MIN_TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each folder's files under ``min_bytes`` into bins of 1 to 2.5 times that size; the last may be smaller.

    A prefix sum gives each file a start offset, and its bin is that offset divided by ``2 * min_bytes``. Files of at
    least ``min_bytes / 2`` sort first and are padded to ``min_bytes``, so exactly two fill a bin. The remaining files
    overflow a bin boundary by less than ``min_bytes / 2``, which keeps bins within bounds without sequential packing.
    """
    size = F.col("size_bytes")
    is_large = size * 2 >= min_bytes
    bucket_offset = F.when(is_large, 0).otherwise(_BUCKETS_PER_FOLDER)
    bucket = bucket_offset + F.pmod(F.xxhash64("file_path"), F.lit(_BUCKETS_PER_FOLDER))
    padded_size = F.when(is_large, min_bytes).otherwise(size)
    binned_files = add_bucketed_prefix_sum(
        files.filter(size < min_bytes),
        ["folder"],
        bucket,
        ["file_path"],
        padded_size,
        "start",
    ).select(
        "file_path",
        "folder",
        "size_bytes",
        int_divide(F.col("start"), 2 * min_bytes).alias("bin_no"),
    )
    bin_sizes = binned_files.groupBy("folder", "bin_no").agg(
        F.sum("size_bytes").alias("bin_bytes")
    )
    return lookup_join(binned_files, bin_sizes, ["folder", "bin_no"])
