"""Sync notices from bundle pages into the registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.functions.text import is_non_empty, concat_non_null
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.merges import align_to_schema
from quaywatch.operators.ranking import first_per_group
from quaywatch.plans.notices import pages
from quaywatch.plans.notices.bundles import is_bundled
from quaywatch.plans.notices.enrichment import PLACEHOLDER_PREFIX, backfill_notices
from quaywatch.plans.notices.settings import LAST_REFRESH, build_setting_row
from quaywatch.plans.review.assessments import build_default_assessments
from quaywatch.sources.schemas import (
    APPLIED_EVENTS,
    ASSESSMENTS,
    DETECTION_QUERIES,
    DETECTION_RESULTS,
    ORIGINAL_QUERIES,
    REGISTRY,
    REJECTED_EVENTS,
    SETTINGS,
    SNAPSHOTS,
)
from quaywatch.sources.store import Store
from quaywatch.sources.tables import get_schema
from quaywatch.sources.workspace import materialize

# Tables that reference notices are listed before the registry.
_CONTENT_TABLES = (
    DETECTION_RESULTS,
    DETECTION_QUERIES,
    ASSESSMENTS,
    SNAPSHOTS,
    REGISTRY,
)
TRACKER_TABLES = (*_CONTENT_TABLES, SETTINGS)


def reset_tracker(store: Store) -> None:
    """Truncate all tracker tables except settings."""
    with store.transaction():
        for name in (
            APPLIED_EVENTS,
            ORIGINAL_QUERIES,
            REJECTED_EVENTS,
            *_CONTENT_TABLES,
        ):
            store.create(name, get_schema(name))


def set_up_tracker(store: Store, now: datetime) -> None:
    """Create or truncate the tracker tables and initialize ``LAST_REFRESH`` to null."""
    with store.transaction():
        reset_tracker(store)
        store.replace(SETTINGS, build_setting_row(store.spark, LAST_REFRESH, None, now))


def _flag_new_notices(notices: DataFrame, registry: DataFrame) -> DataFrame:
    existing_ids = registry.select("bcr_id", F.lit(False).alias("is_new"))
    return notices.join(existing_ids, "bcr_id", "left").fillna({"is_new": True})


def get_listed_notices(
    bundles: DataFrame, fetches: DataFrame, registry: DataFrame, docs_root: str
) -> DataFrame:
    """Return each notice's first listing on its bundle page, with the bundle's status and dates, and ``is_new``."""
    bundle_pages = pages.get_bundle_pages(fetches, docs_root).join(bundles, "bundle_id")
    passthrough_cols = ("base_url", "bundle_status", *pages.LIFECYCLE_PATTERNS)
    notice_rows = pages.extract_notice_rows(
        pages.with_lifecycle_dates(bundle_pages), *passthrough_cols, docs_root=docs_root
    )
    return _flag_new_notices(
        first_per_group(notice_rows, ["base_url", "bcr_id"], ["row_no"]), registry
    )


def _build_new_notices(
    listed: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Build registry rows for new notices, with placeholder titles to be backfilled from the notice pages."""
    initial_values = {
        "unbundled": F.lit(False),
        "title": concat_non_null(
            PLACEHOLDER_PREFIX, pages.extract_notice_number("bcr_id")
        ),
        "description": F.lit(""),
        "impact_default": F.col("impact"),
        "fetched_at": timestamp_ntz_lit(now),
    }
    return align_to_schema(
        registry, listed.filter("is_new").withColumns(initial_values)
    )


def _with_refreshed_status(notices: DataFrame, listed: DataFrame) -> DataFrame:
    """Refresh ``bundle_status`` for bundles with no new notices, flagging changed rows as ``restated``."""
    fully_loaded_bundles = (
        listed.groupBy("bundle_id", F.col("bundle_status").alias("present_status"))
        .agg(F.bool_and(~F.col("is_new")).alias("is_complete"))
        .filter("is_complete")
    )
    stored_status = F.col("bundle_status")
    current_status = F.col("present_status")
    needs_update = (
        F.col("is_complete") & is_bundled() & ~stored_status.eqNullSafe(current_status)
    )
    updates = {
        "restated": needs_update,
        "bundle_status": F.when(needs_update, current_status).otherwise(stored_status),
    }
    return lookup_join(notices, fully_loaded_bundles, ["bundle_id"]).withColumns(
        updates
    )


def load_bundles(
    store: Store,
    bundles: DataFrame,
    fetches: DataFrame,
    now: datetime,
    user: str,
    backfill_stored: bool = True,
    docs_root: str = pages.DOCS_ROOT,
) -> None:
    """Add the unknown notices of ``bundles`` (``bundle_id``, ``bundle_status``), each with a default assessment.

    New notices get their texts from their pages and, with ``backfill_stored``, so do stored ones that lack them.
    A bundle without a usable page adds nothing and holds up no other. All tables change together.
    """
    registry = store.read(REGISTRY)
    listed = materialize(
        get_listed_notices(bundles, fetches, registry, docs_root), "listed-notices"
    )
    new_notices = _build_new_notices(listed, registry, now)
    notices = registry.withColumn("is_new", F.lit(False)).unionByName(
        new_notices.withColumn("is_new", F.lit(True))
    )
    notices = _with_refreshed_status(
        backfill_notices(notices, fetches, F.col("is_new") | backfill_stored), listed
    )
    changed = notices.filter(
        F.col("is_new") | F.col("restated") | (F.col("outcome") == "updated")
    )
    upserts = {REGISTRY: changed.select(*registry.columns)}
    appends = {}
    if not new_notices.isEmpty():
        upserts[SETTINGS] = build_setting_row(
            store.spark, LAST_REFRESH, now.isoformat(), now
        )
        appends[ASSESSMENTS] = build_default_assessments(
            new_notices, store.read(ASSESSMENTS), now, user
        )
    store.write_all(upsert=upserts, append=appends)


def preview_sync(
    bundles: DataFrame,
    fetches: DataFrame,
    registry: DataFrame,
    docs_root: str = pages.DOCS_ROOT,
) -> DataFrame:
    """Return each bundle's dry-run outcome: ERROR (page missing or empty), WARN (no notices parsed) or OK."""
    bundle_pages = pages.get_bundle_pages(fetches, docs_root)
    listings = (
        pages.extract_notice_rows(bundle_pages, "base_url")
        .groupBy("base_url", "bundle_id", "bcr_id")
        .count()
    )
    notice_counts = (
        _flag_new_notices(listings, registry)
        .groupBy("bundle_id")
        .agg(
            F.sum("count").alias("parsed_rows"),
            F.count_if("is_new").alias("new_notices"),
        )
    )
    bundle_stats = (
        bundles.join(bundle_pages.select("bundle_id", "base_url"), "bundle_id", "left")
        .join(notice_counts, "bundle_id", "left")
        .fillna(0, ["parsed_rows", "new_notices"])
    )
    no_page = F.col("base_url").isNull()
    no_rows = F.col("parsed_rows") == 0
    outcome = F.when(no_page, "ERROR").when(no_rows, "WARN").otherwise("OK")
    detail = (
        F.when(no_page, "the bundle's page has not landed or is empty")
        .when(
            no_rows, "the page lists no notices; parse_diagnostics shows what it holds"
        )
        .otherwise(
            F.format_string(
                "%d of %d listed notices are new", "new_notices", "parsed_rows"
            )
        )
    )
    message = F.format_string(
        "%s (%s): %s - %s", "bundle_id", "bundle_status", outcome, detail
    )
    return bundle_stats.select(
        "bundle_id",
        "bundle_status",
        outcome.alias("outcome"),
        "parsed_rows",
        "new_notices",
        message.alias("message"),
    )


def compute_bundle_totals(registry: DataFrame) -> DataFrame:
    """Count bundled notices per bundle and status: in total, by impact level and with a description."""
    return (
        registry.filter(is_bundled())
        .groupBy("bundle_id", "bundle_status")
        .agg(
            F.count("*").alias("notice_count"),
            *(
                F.count_if(F.col("impact_default") == level).alias(level.lower())
                for level in pages.IMPACTS
            ),
            F.count_if(is_non_empty("description")).alias("with_description"),
        )
    )
