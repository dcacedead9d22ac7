"""Determine which bundles to load: those the service lists as active and those explicitly requested."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import has_match, trim_to_null, parse_json, strip
from quaywatch.plans.notices.events import (
    EVENT_ORDER,
    get_latest_events,
    filter_by_kind,
    build_rejections,
)

_LIST_ENTRY_SCHEMA = "name string, isDefault boolean, isEnabled boolean"


def is_bundled() -> Column:
    """Return whether a notice belongs to the bundle system. A null ``unbundled`` flag counts as bundled."""
    return ~F.col("unbundled").eqNullSafe(True)


def get_active_bundles(events: DataFrame) -> DataFrame:
    """Return each bundle in the service's JSON lists, with the flags and status from its latest entry.

    Entries are parsed individually so that a malformed entry does not invalidate the rest of its list.
    """
    entries = (
        filter_by_kind(events, "bundle_list")
        .select(
            *EVENT_ORDER,
            F.posexplode(parse_json("payload", "array<string>")).alias(
                "place", "entry"
            ),
        )
        .withColumn("entry", F.from_json("entry", _LIST_ENTRY_SCHEMA))
        .withColumn("bundle_id", trim_to_null("entry.name"))
        .filter(F.col("bundle_id").isNotNull())
    )
    is_default, is_enabled = (
        F.col(f"entry.{flag}").eqNullSafe(True) for flag in ("isDefault", "isEnabled")
    )
    status = (
        F.when(is_enabled & is_default, "Enabled by Default")
        .when(is_enabled, "Enabled")
        .when(is_default, "Draft")
        .otherwise("Disabled by Default")
    )
    return get_latest_events(entries, "bundle_id", "place").select(
        "bundle_id",
        is_default.alias("is_default"),
        is_enabled.alias("is_enabled"),
        status.alias("bundle_status"),
    )


def _has_valid_bundle_id() -> Column:
    return F.coalesce(
        has_match(strip("subject"), r"\A[0-9]{4}_[0-9]{2}\z"), F.lit(False)
    )


def get_requested_bundles(events: DataFrame) -> DataFrame:
    """Return each well-formed requested bundle ID with the status from its latest request."""
    requests = (
        filter_by_kind(events, "load_bundle")
        .filter(_has_valid_bundle_id())
        .withColumn("bundle_id", strip("subject"))
    )
    return get_latest_events(requests, "bundle_id").select(
        "bundle_id", F.col("payload").alias("bundle_status")
    )


def get_rejected_requests(events: DataFrame) -> DataFrame:
    """Return rejection records for load requests with a missing or malformed bundle ID."""
    return build_rejections(
        filter_by_kind(events, "load_bundle"),
        F.when(~_has_valid_bundle_id(), "bundle id is not shaped YYYY_NN"),
    )
