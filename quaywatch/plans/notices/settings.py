"""The tracker's key-value settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.dates import timestamp_ntz_lit

LAST_REFRESH = "LAST_REFRESH"


def build_setting_row(
    spark: SparkSession, key: str, value: str | None, now: datetime
) -> DataFrame:
    """Build a single key-value row to upsert into the settings table."""
    row = spark.range(1, numPartitions=1).select(
        F.lit(key), F.lit(value).cast("string"), timestamp_ntz_lit(now)
    )
    return row.toDF("setting_key", "setting_value", "updated_at")


def get_setting(settings: DataFrame, key: str) -> str | None:
    """Return the value for ``key``, or None if it is unset."""
    return (
        settings.filter(F.col("setting_key") == key)
        .select(F.max("setting_value"))
        .first()[0]
    )


def last_sync_columns(settings: DataFrame) -> list[Column]:
    """Return ``last_refresh`` (time of the latest sync that added a notice) and ``last_sync_label`` for display."""
    last_refresh = F.lit(get_setting(settings, LAST_REFRESH)).cast("timestamp_ntz")
    time_label = F.format_string(
        "%02d:%02d UTC", F.hour(last_refresh), F.minute(last_refresh)
    )
    label = F.concat(F.date_format(last_refresh.cast("date"), "MMM dd "), time_label)
    return [
        last_refresh.alias("last_refresh"),
        F.coalesce(label, F.lit("Never")).alias("last_sync_label"),
    ]
