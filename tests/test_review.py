import json
from datetime import datetime
from pathlib import Path

import pytest

from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.plans.review import jobs
from quaywatch.plans.review.views import SHEET_COLUMNS
from quaywatch.sources.schemas import REJECTED_EVENTS
from quaywatch.sources.stage import get_stage_folders
from quaywatch.sources.store import Store
from quaywatch.streaming.jobs import stream_assessment_upserts
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_event,
    make_notice,
    collect_rows,
    query_duckdb,
    table_rows,
    write_tables,
)


def make_assessment(bcr_id: str, status: str | None, **columns) -> dict:
    return {"bcr_id": bcr_id, "assessment_id": 1, "nonprod_status": status, **columns}


def active(*names: str) -> list[dict]:
    return [
        make_event(
            1, "bundle_list", payload=json.dumps([{"name": name} for name in names])
        )
    ]


@pytest.mark.parametrize("job", [jobs.save_assessments, stream_assessment_upserts])
def test_edited_sample_assessments_match_reference_sql_ignoring_generated_ids(
    spark, sample_dir, job
):
    existing_ids = {
        row["assessment_id"] for row in table_rows(sample_dir, "assessments")
    }
    rows_by_id = collect_by_key(job(spark, sample_dir), "assessment_id")
    masked_rows = [
        {**row, "assessment_id": row_id if row_id in existing_ids else None}
        for row_id, row in rows_by_id.items()
    ]
    assert None not in rows_by_id
    assert_same_rows(
        masked_rows, query_duckdb(sample_dir, load_portable_sql("edited_assessments"))
    )


def test_upserts_latest_edit_including_nulls_and_rejects_invalid_edits(spark, tmp_path):
    existing = make_assessment(
        "b/1",
        "Tested",
        notes="old",
        coe_brief="{}",
        last_updated_at=datetime(2030, 1, 1),
    )
    events = [
        make_event(9, "edit", "b/1", minute=1, edit={"nonprod_status": "N/A"}),
        make_event(1, "edit", "b/1", minute=2, edit={"nonprod_status": "Lost the tie"}),
        make_event(
            2,
            "edit",
            "b/1",
            minute=2,
            edit={"nonprod_status": "In Review", "effective_impact": "Low"},
        ),
        make_event(3, "edit", "b/1", minute=3),
        make_event(
            4, "edit", "b/2", edit={"effective_impact": "High", "risk_accepted": True}
        ),
        make_event(5, "edit", "unknown", edit={}),
        make_event(6, "edit", None, edit={}),
    ]
    registry = [make_notice("b/1", impact_default="Low"), make_notice("b/2")]
    data_dir = write_tables(
        tmp_path / "data",
        notice_registry=registry,
        assessments=[existing],
        notice_events=events,
    )
    saved_df = jobs.save_assessments(spark, data_dir, str(tmp_path / "store"))
    columns = (
        "bundle_id",
        "nonprod_status",
        "impact_override",
        "notes",
        "risk_accepted",
        "coe_brief",
    )
    assert collect_by_key(saved_df, "bcr_id", *columns) == {
        "b/1": (None, "In Review", None, None, False, "{}"),
        "b/2": ("b", None, "High", None, True, None),
    }
    assert_same_rows(
        jobs.save_assessments(spark, data_dir, str(tmp_path / "store")), saved_df
    )
    assert collect_by_key(
        Store(spark, tmp_path / "store").read(REJECTED_EVENTS), "event_id", "reason"
    ) == {
        3: "edit is empty",
        5: "unknown notice",
        6: "unknown notice",
    }
    view_df = jobs.registry_view(spark, data_dir, str(tmp_path / "store"))
    assert collect_by_key(view_df, "bcr_id", "effective_impact") == {
        "b/1": "Low",
        "b/2": "High",
    }


def test_status_board_uses_first_non_blank_date_and_includes_empty_bundles(
    spark, tmp_path
):
    registry = [
        make_notice("b/1", ebd="2026-4-2"),
        make_notice("b/2", impact_default="High", ebd="\xa0"),
        make_notice("b/3", impact_default="Low", ebd=" May 1, 2026 "),
        make_notice("b/4", impact_default="High", ebd="2026-4-3", unbundled=True),
    ]
    assessments = [
        make_assessment("b/1", "Tested"),
        make_assessment("b/2", ""),
        make_assessment("b/3", "Action Required"),
    ]
    data_dir = write_tables(
        tmp_path,
        notice_registry=registry,
        assessments=assessments,
        notice_events=active("b", "empty"),
    )
    assert collect_by_key(
        jobs.bundle_status_board(spark, data_dir),
        "bundle_id",
        "ebd",
        "ebd_band",
        "total",
        "progress_pct",
    ) == {
        "b": ("May 1, 2026", "soon", 3, 66),
        "empty": (None, None, 0, 0),
    }
    [alert_at_30_days] = collect_rows(jobs.attention_alert(spark, data_dir))
    assert tuple(alert_at_30_days.values()) == ("urgent", 1, 1, 0, 30, 1)
    [alert_at_31_days] = collect_rows(
        jobs.attention_alert(spark, data_dir, now=datetime(2026, 3, 31))
    )
    assert tuple(alert_at_31_days.values()) == ("action_required", 0, 0, 0, None, 1)


@pytest.fixture
def mixed_notices(tmp_path):
    registry = [
        make_notice("a/1", title="DROPS x", category="SQL", impact_default="Low"),
        make_notice("a/2", title="hides y", category="SQL", impact_default="High"),
        make_notice("a/3", title="renames z", category="", impact_default="TBD"),
        make_notice("a/4", title="keeps all", category="SQL"),
        make_notice("a/5", title=None),
        make_notice("b/6", title="rejects"),
        make_notice("unbundled/7", title="drops", unbundled=True),
    ]
    assessments = [
        make_assessment("a/3", "Action Required", case_id="007"),
        make_assessment("a/1", "odd status"),
    ]
    return write_tables(
        tmp_path / "data", notice_registry=registry, assessments=assessments
    )


def test_worklist_is_sorted_by_priority(spark, mixed_notices):
    worklist_df = jobs.notice_worklist(spark, mixed_notices)
    assert collect_by_key(
        worklist_df,
        "bcr_id",
        "list_no",
        "category_label",
        "starts_category",
        "listed",
        "not_started",
    ) == {
        "a/3": (1, "Other", True, 3, 1),
        "a/2": (2, "SQL", True, 3, 1),
        "a/1": (3, "SQL", False, 3, 1),
        "b/6": (1, "Other", True, 1, 1),
    }
    filtered_df = jobs.notice_worklist(
        spark, mixed_notices, None, bundle_id="a", category="SQL", status="Not Started"
    )
    assert collect_by_key(filtered_df, "bcr_id", "list_no") == {"a/2": 1, "a/4": 2}


def test_csv_export_applies_filters_and_replaces_previous_export(
    spark, mixed_notices, tmp_path
):
    csv_dir = str(tmp_path / "export")
    assert (
        jobs.export_assessments_csv(
            spark, mixed_notices, include_unbundled=False, csv_dir=csv_dir
        ).count()
        == 6
    )
    jobs.export_assessments_csv(
        spark, mixed_notices, bundle_id="a", status="Action Required", csv_dir=csv_dir
    )
    [csv_file] = Path(get_stage_folders(spark, csv_dir)[-1]).glob("*.csv")
    expected_row = 'a/3,a,"",renames z,TBD,Action Required,Not Started,,,,007,false'
    assert csv_file.read_text().splitlines() == [",".join(SHEET_COLUMNS), expected_row]
