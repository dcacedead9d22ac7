"""Check that tracker jobs build on each other's results when run sequentially against the same store."""

from quaywatch.defaults import NOW
from quaywatch.plans.briefs.jobs import generate_missing_briefs
from quaywatch.plans.detection.jobs import (
    exposure_priorities,
    run_detection,
    save_and_approve_queries,
)
from quaywatch.plans.notices.jobs import (
    add_unbundled_notices,
    load_historical_bundles,
    refetch_descriptions,
    sync_active_bundles,
)
from quaywatch.plans.notices.settings import LAST_REFRESH, build_setting_row
from quaywatch.plans.review.assessments import EDIT_EVENT_COLUMN
from quaywatch.plans.review.jobs import bundle_status_board, save_assessments
from quaywatch.plans.tracker.jobs import refresh_tracker, stored_settings, sync_status
from quaywatch.plans.upkeep.jobs import clear_tracker
from quaywatch.sources.schemas import REJECTED_EVENTS, SETTINGS
from quaywatch.sources.store import Store
from quaywatch.streaming.jobs import stream_assessment_upserts
from tests.support import collect_by_key, make_event, make_notice, write_tables


def test_refresh_applies_earlier_events_to_new_notice_and_is_idempotent(
    spark, tmp_path
):
    new_bcr_id = "unbundled/7"
    events = [
        make_event(
            1,
            "edit",
            new_bcr_id,
            edit={"nonprod_status": "Tested", "effective_impact": "High"},
        ),
        make_event(
            2,
            "save_query",
            new_bcr_id,
            payload="SELECT 1",
            detection={"match_pattern": "%old%"},
        ),
        make_event(3, "approve_query", new_bcr_id),
        make_event(
            4,
            "add_unbundled",
            minute=9,
            form={"title": "New", "case_id": "7", "impact": "Low"},
        ),
        make_event(5, "save_query", "b/1", payload="SELECT 2"),
        make_event(6, "edit", "unknown", edit={}),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        notice_events=events,
        notice_registry=[make_notice("b/1"), make_notice("b/2")],
        assessments=[{"bcr_id": "b/2", "assessment_id": 1, "coe_brief": "{}"}],
        query_history=[
            {"query_id": "q", "query_text": "the old way", "start_time": NOW}
        ],
        detection_queries=[],
        landed_pages=[],
    )
    columns = (
        "effective_impact",
        "nonprod_status",
        "has_assessment",
        "has_brief",
        "query_state",
        "affected_count",
    )
    for _ in range(2):
        assert collect_by_key(
            refresh_tracker(spark, data_dir, store_dir=str(tmp_path / "store")),
            "bcr_id",
            *columns
        ) == {
            new_bcr_id: ("High", "Tested", True, False, "approved", 1),
            "b/1": (None, "Not Started", False, False, "saved", None),
            "b/2": (None, "Not Started", True, True, "none", None),
        }
    assert collect_by_key(
        Store(spark, tmp_path / "store").read(REJECTED_EVENTS), "event_id", "reason"
    ) == {6: "unknown notice"}


def test_clear_tracker_preserves_settings(spark, tmp_path):
    Store(spark, tmp_path).replace(
        SETTINGS, build_setting_row(spark, LAST_REFRESH, "2026-03-08T02:05:00", NOW)
    )
    clear_tracker(spark, str(tmp_path))
    assert set(
        collect_by_key(stored_settings(spark, str(tmp_path)), "setting_key")
    ) == {LAST_REFRESH}
    assert collect_by_key(
        sync_status(spark, str(tmp_path)), "notice_count", "last_sync_label"
    ) == {0: "Mar 08 02:05 UTC"}
