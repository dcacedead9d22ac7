"""Entry points for assessing notices. Given a ``store_dir``, they use the tables that upstream jobs wrote there."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.defaults import NOW
from quaywatch.plans.notices.jobs import active_bundle_status
from quaywatch.plans.review import assessments, board, views
from quaywatch.sources.csv_files import read_csv
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY
from quaywatch.sources.stage import overwrite_stage
from quaywatch.sources.store import read_current_table, open_store
from quaywatch.sources.tables import read_table

# Title keywords for changes that tend to break existing statements.
BREAKING_CHANGES = "drops|rejects|renames|hides|rounds"


def _read_assessed_notices(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    registry, stored_assessments = (
        read_current_table(spark, data_dir, name, store_dir)
        for name in (REGISTRY, ASSESSMENTS)
    )
    return views.join_assessments(registry, stored_assessments)


def save_assessments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the latest edit of each notice into the assessments and return the stored table.

    Edits that cannot be applied are written to the ``rejected_events`` table.
    """
    store = open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS)
    assessments.apply_edits(store, read_table(spark, data_dir, "notice_events"))
    return store.read(ASSESSMENTS).drop(assessments.EDIT_EVENT_COLUMN)


def registry_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every notice with its assessment and effective impact."""
    return _read_assessed_notices(spark, data_dir, store_dir).drop(
        "assessment_id", "coe_brief"
    )


def enforcement_countdown(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Parse each notice's free-text enforcement date and compute the days remaining and urgency band."""
    countdown = board.with_countdown(
        read_current_table(spark, data_dir, REGISTRY, store_dir), now.date()
    )
    return countdown.select("bcr_id", "ebd_date", "days_to_ebd", "ebd_band")


def bundle_status_board(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each active bundle's dates, countdown to enforcement, notice counts and review progress."""
    return board.build_status_board(
        active_bundle_status(spark, data_dir),
        _read_assessed_notices(spark, data_dir, store_dir),
        now.date(),
    )


def attention_alert(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Build a single alert for important notices that are still unreviewed within 30 days of enforcement."""
    return board.build_alert(
        active_bundle_status(spark, data_dir),
        _read_assessed_notices(spark, data_dir, store_dir),
        now.date(),
    )


def historical_bundles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the bundles that are in the registry but no longer active."""
    registry = read_current_table(spark, data_dir, REGISTRY, store_dir)
    return board.get_retired_bundles(active_bundle_status(spark, data_dir), registry)


def notice_worklist(
    spark: SparkSession,
    data_dir: str,
    search: str | None = BREAKING_CHANGES,
    bundle_id: str | None = None,
    category: str | None = None,
    status: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Search notices by title and rank each bundle's matches by review priority."""
    return views.build_worklist(
        _read_assessed_notices(spark, data_dir, store_dir),
        search,
        bundle_id,
        category,
        status,
    )


def unbundled_notices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the changes tracked outside the bundle system with their date and review status."""
    return views.build_unbundled_view(
        _read_assessed_notices(spark, data_dir, store_dir)
    )


def export_assessments_csv(
    spark: SparkSession,
    data_dir: str,
    bundle_id: str | None = None,
    status: str | None = None,
    include_unbundled: bool = True,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export the assessment sheet as CSV for sign-off, overwriting any previous export, and read it back.

    The output folder is logged; use ``list_stage`` to get the file paths later.
    """
    sheet = views.build_assessment_sheet(
        _read_assessed_notices(spark, data_dir, store_dir),
        bundle_id,
        status,
        include_unbundled,
    )
    return read_csv(
        spark, overwrite_stage(sheet, csv_dir, compression="none"), sheet.schema
    )
