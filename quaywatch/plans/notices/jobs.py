"""Entry points for parsing landed pages and maintaining the notice registry."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW, USER
from quaywatch.functions.markup import is_markdown_url
from quaywatch.operators.joins import lookup_join
from quaywatch.plans.notices import bundles, enrichment, forms, pages, sync
from quaywatch.plans.notices.events import filter_new_rejections
from quaywatch.plans.notices.pages import DOCS_ROOT
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY, REJECTED_EVENTS
from quaywatch.sources.store import Store, read_current_table, open_store
from quaywatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_events")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


def active_bundle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service's JSON lists of active bundles into one status per bundle."""
    return bundles.get_active_bundles(_read_events(spark, data_dir))


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches to one row per page, preferring Markdown over HTML."""
    return pages.select_preferred_fetches(_read_fetches(spark, data_dir))


def markdown_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a title and a synopsis without boilerplate from every Markdown page."""
    return pages.extract_summaries(
        pages.get_readable_pages(
            _read_fetches(spark, data_dir).filter(is_markdown_url("url"))
        )
    )


def html_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a title and the main text from every page that landed only as HTML."""
    # Markdown fetches are only needed to exclude their pages, so their bodies can be set to null.
    html_bodies = _read_fetches(spark, data_dir).withColumn(
        "body", F.when(~is_markdown_url("url"), F.col("body"))
    )
    return pages.extract_summaries(pages.get_readable_pages(html_bodies))


def bundle_lifecycle_dates(
    spark: SparkSession, data_dir: str, docs_root: str = DOCS_ROOT
) -> DataFrame:
    """Extract the dates on which each bundle is introduced, enabled by default and generally enabled."""
    pages_with_dates = pages.with_lifecycle_dates(
        pages.get_bundle_pages(_read_fetches(spark, data_dir), docs_root)
    )
    return pages_with_dates.select("bundle_id", *pages.LIFECYCLE_PATTERNS)


def bundle_notice_rows(
    spark: SparkSession, data_dir: str, docs_root: str = DOCS_ROOT
) -> DataFrame:
    """Extract the notices in each bundle page's table with their category, impact and link."""
    return pages.extract_notice_rows(
        pages.get_bundle_pages(_read_fetches(spark, data_dir), docs_root),
        docs_root=docs_root,
    )


def parse_diagnostics(
    spark: SparkSession, data_dir: str, docs_root: str = DOCS_ROOT
) -> DataFrame:
    """Return diagnostics for bundle pages that yield no notices."""
    return pages.find_unparsable_pages(
        pages.get_bundle_pages(_read_fetches(spark, data_dir), docs_root)
    )


def sync_report(
    spark: SparkSession,
    data_dir: str,
    docs_root: str = DOCS_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Dry-run the sync and report the outcome for each active bundle."""
    registry = read_current_table(spark, data_dir, REGISTRY, store_dir)
    return sync.preview_sync(
        active_bundle_status(spark, data_dir),
        _read_fetches(spark, data_dir),
        registry,
        docs_root,
    )


def sync_active_bundles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    user: str = USER,
    docs_root: str = DOCS_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Sync active bundles, weekly or on demand: add new notices, refresh statuses, backfill titles and descriptions.

    Returns the stored registry.
    """
    store = open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS)
    active_bundles = active_bundle_status(spark, data_dir)
    sync.load_bundles(
        store,
        active_bundles,
        _read_fetches(spark, data_dir),
        now,
        user,
        docs_root=docs_root,
    )
    return store.read(REGISTRY)


def first_registry_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    user: str = USER,
    docs_root: str = DOCS_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Initialize the tracker, overwriting existing tables, then run the initial sync and return per-bundle totals."""
    store = Store(spark, store_dir)
    with store.transaction():
        sync.set_up_tracker(store, now)
        active_bundles = active_bundle_status(spark, data_dir)
        sync.load_bundles(
            store,
            active_bundles,
            _read_fetches(spark, data_dir),
            now,
            user,
            docs_root=docs_root,
        )
    log.info(
        "rows per table: %s", dict(store.row_counts(sync.TRACKER_TABLES).collect())
    )
    return sync.compute_bundle_totals(store.read(REGISTRY))


def load_historical_bundles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    user: str = USER,
    docs_root: str = DOCS_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the requested historical bundles and return their stored notices.

    Requests with a malformed id are written to the ``rejected_events`` table.
    """
    events = _read_events(spark, data_dir)
    fetches = _read_fetches(spark, data_dir)
    requested = bundles.get_requested_bundles(events)
    store = open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS)
    with store.transaction():
        store.append(
            REJECTED_EVENTS,
            filter_new_rejections(store, bundles.get_rejected_requests(events)),
        )
        sync.load_bundles(
            store,
            requested,
            fetches,
            now,
            user,
            backfill_stored=False,
            docs_root=docs_root,
        )
    return lookup_join(
        store.read(REGISTRY), requested.select("bundle_id"), ["bundle_id"], "left_semi"
    )


def backfill_descriptions(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill missing descriptions and placeholder titles of stored notices from their pages."""
    store = open_store(spark, store_dir, data_dir, REGISTRY)
    return enrichment.enrich_registry(
        store, _read_fetches(spark, data_dir), limit=limit
    )


def refetch_descriptions(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Overwrite the descriptions of all bundled notices from their pages, to repair corrupted or stale text."""
    store = open_store(spark, store_dir, data_dir, REGISTRY)
    return enrichment.enrich_registry(
        store, _read_fetches(spark, data_dir), force=True, limit=limit
    )


def add_unbundled_notices(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    user: str = USER,
    store_dir: str | None = None,
) -> DataFrame:
    """Add manually submitted notices, skipping duplicates, and return the stored registry.

    Forms without a title are written to the ``rejected_events`` table.
    """
    store = open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS)
    forms.append_submitted_notices(store, _read_events(spark, data_dir), now, user)
    return store.read(REGISTRY)


def registry_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count registry notices per bundle and status: in total, by impact level and with a description."""
    return sync.compute_bundle_totals(
        read_current_table(spark, data_dir, REGISTRY, store_dir)
    )
