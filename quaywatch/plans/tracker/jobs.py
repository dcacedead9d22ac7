"""Entry points for running the tracker pipeline and reporting its sync status."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW, USER
from quaywatch.operators.generation import TextGenerator
from quaywatch.plans.briefs.jobs import generate_missing_briefs
from quaywatch.plans.detection.jobs import run_detection, save_and_approve_queries
from quaywatch.plans.notices.jobs import (
    add_unbundled_notices,
    load_historical_bundles,
    sync_active_bundles,
)
from quaywatch.plans.notices.pages import DOCS_ROOT
from quaywatch.plans.notices.settings import last_sync_columns
from quaywatch.plans.notices.sync import set_up_tracker
from quaywatch.plans.review.jobs import save_assessments
from quaywatch.plans.review.views import join_assessments
from quaywatch.plans.upkeep.jobs import clear_tracker
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY, SETTINGS
from quaywatch.sources.store import Store


def refresh_tracker(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    user: str = USER,
    generator: TextGenerator | None = None,
    docs_root: str = DOCS_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the full tracker pipeline and return each notice's review status and affected query count.

    Notices are loaded first so that edits and saves can reference new ones, followed by briefs and detection. Events
    that cannot be applied are written to ``rejected_events``. Each step commits independently and never duplicates a
    notice, assessment or query, so an interrupted run is safe to retry.
    """
    store = Store(spark, store_dir)
    sync_active_bundles(spark, data_dir, now, user, docs_root, store.root)
    load_historical_bundles(spark, data_dir, now, user, docs_root, store.root)
    add_unbundled_notices(spark, data_dir, now, user, store.root)
    save_assessments(spark, data_dir, store.root)
    queries = save_and_approve_queries(spark, data_dir, store.root)
    generate_missing_briefs(spark, data_dir, generator, store_dir=store.root)
    detection_results = run_detection(
        spark, data_dir, now=now, user=user, store_dir=store.root
    )

    store.refresh()
    notices = join_assessments(store.read(REGISTRY), store.read(ASSESSMENTS))
    query_state = (
        F.when(F.isnull("detection_sql"), "none")
        .when(F.col("approved"), "approved")
        .otherwise("saved")
    )
    return (
        notices.join(queries, "bcr_id", "left")
        .join(detection_results, "bcr_id", "left")
        .select(
            *(
                "bcr_id",
                "bundle_id",
                "bundle_status",
                "title",
                "effective_impact",
                "nonprod_status",
                "prod_status",
            ),
            F.isnotnull("assessment_id").alias("has_assessment"),
            F.isnotnull("coe_brief").alias("has_brief"),
            query_state.alias("query_state"),
            "affected_count",
        )
    )


def stored_settings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the tracker's settings as key-value rows."""
    return Store(spark, store_dir).read(SETTINGS)


def sync_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the stored notice count and the time of the last sync that added notices."""
    store = Store(spark, store_dir)
    return store.read(REGISTRY).select(
        F.count("*").alias("notice_count"), *last_sync_columns(store.read(SETTINGS))
    )


def last_sync_status(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    next_sync: datetime = NOW + timedelta(days=4, hours=19),
    docs_root: str = DOCS_ROOT,
) -> DataFrame:
    """Run setup, two syncs and a reset against a new store, and return the sync status after each step."""
    store = Store(spark)
    set_up_tracker(store, now)
    statuses = [sync_status(spark, store.root)]
    for run_at in (now, next_sync):
        sync_active_bundles(
            spark, data_dir, run_at, docs_root=docs_root, store_dir=store.root
        )
        statuses.append(sync_status(spark, store.root))
    clear_tracker(spark, store.root)
    statuses.append(sync_status(spark, store.root))
    step_statuses = (
        status.select(F.lit(step).alias("step_no"), "*")
        for step, status in enumerate(statuses, 1)
    )
    return reduce(DataFrame.union, step_statuses)
