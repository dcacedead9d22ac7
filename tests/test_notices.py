"""The pages, bundle lists and forms in these tests are synthetic, and some are intentionally malformed."""

import json
import re
from datetime import datetime

import pytest

from quaywatch.defaults import NOW
from quaywatch.plans.notices import jobs
from quaywatch.plans.notices.enrichment import build_page_updates
from quaywatch.plans.notices.pages import DOCS_ROOT
from quaywatch.plans.notices.settings import LAST_REFRESH, get_setting
from quaywatch.plans.upkeep.jobs import tracker_table_counts
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY, REJECTED_EVENTS, SETTINGS
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    collect_by_key,
    make_event,
    make_notice,
    get_physical_plan,
    collect_rows,
    settings,
    write_tables,
)

EARLIER = datetime(2026, 3, 1)
LATER = datetime(2026, 3, 2)


def make_fetch_rows(pages: dict[str, str]) -> list[tuple]:
    return [
        (fetch_id, DOCS_ROOT + path, 200, body, EARLIER)
        for fetch_id, (path, body) in enumerate(pages.items())
    ]


def make_html_row(first_cell: str, second_cell: str = "") -> str:
    return f"<tr><td>{first_cell}</td><td>{second_cell}</td></tr>"


def make_listing_row(path: str, impact: str = "Low") -> str:
    return make_html_row(
        f'<a href="/en/release-notes/bcr-bundles/{path}">x</a>', impact
    )


def bundle_list(event_id: int, *names: str, minute: int = 0, **flags) -> dict:
    return make_event(
        event_id,
        "bundle_list",
        minute=minute,
        payload=json.dumps([{"name": n, **flags} for n in names]),
    )


@pytest.fixture
def tracker(tmp_path):
    """Write tables where bundle 01 has a new notice, 02 has none, 03 has no HTML table, 04 has no page, and 2025_07 is inactive."""
    pages = {
        "2026_01_bundle.md": "Introduced in the 9.1 release (May 3, 2026)"
        + make_listing_row("2026_01/bcr-1")
        + make_listing_row("2026_01/bcr-2", "High")
        + make_listing_row("2026_01/bcr-2"),
        "2026_02_bundle": make_listing_row("2026_02/bcr-3"),
        "2026_03_bundle.md": "moved to /bcr-7 and /bcr-x",
        "2025_07_bundle.md": make_listing_row("2025_07/bcr-9"),
        "2026_01/bcr-1.md": "# One\nText of one",
        "2026_01/bcr-2": "<h1>Two</h1><main>Text of two</main>",
        "2026_02/bcr-3.md": "# Only a title",
    }
    registry = [
        make_notice(
            "2026_01/bcr-1", title="BCR-1", description="old", fetched_at=EARLIER
        ),
        make_notice(
            "2026_02/bcr-3", title="BCR-3", description="old", fetched_at=LATER
        ),
        make_notice("2026_02/bcr-4", title="Four", unbundled=True),
        make_notice("2026_03/bcr-5", title="Five"),
    ]
    registry = [
        {**row, "bundle_status": "Stale", "docs_url": f"{DOCS_ROOT}{row['bcr_id']}.md/"}
        for row in registry
    ]
    events = [
        bundle_list(1, "2026_01", "2026_02", "2026_03", "2026_04", isEnabled=True),
        make_event(2, "load_bundle", "\xa02025_07 ", minute=5, payload="Enforced"),
        make_event(3, "load_bundle", "2025_07", minute=1, payload="Draft"),
        make_event(4, "load_bundle", "2025-07"),
        make_event(4, "load_bundle", "2025-07"),
        make_event(5, "load_bundle", None),
        make_event(6, "load_bundle", "2026_02", payload=None),
    ]
    assessments = [{"bcr_id": "2026_01/bcr-1", "assessment_id": 7}]
    return write_tables(
        tmp_path / "data",
        landed_pages=make_fetch_rows(pages),
        notice_registry=registry,
        notice_events=events,
        assessments=assessments,
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def test_bundle_status_uses_latest_entry_and_ignores_malformed_lists(spark, tmp_path):
    mixed_payload = '[{"name": "b"}, 5, null, {"name": " "}, {"name": " b ", "isDefault": true, "isEnabled": null}]'
    events = [
        bundle_list(1, "a", minute=9, isDefault=True, isEnabled=True),
        bundle_list(2, "a", minute=1),
        make_event(3, "bundle_list", payload=mixed_payload),
        make_event(4, "bundle_list", payload='{"name": "object"}'),
        make_event(5, "bundle_list", payload='[{"name": "cut"}, {"name"'),
    ]
    statuses_df = jobs.active_bundle_status(
        spark, write_tables(tmp_path, notice_events=events)
    )
    assert collect_by_key(statuses_df, "bundle_id", "bundle_status") == {
        "a": "Enabled by Default",
        "b": "Draft",
    }


def test_resolve_pages_prefers_markdown_even_if_empty_and_ignores_later_failures(
    spark, tmp_path
):
    attempts = [
        (1, "a.md/", 200, None, EARLIER),
        (2, "a", 200, "html", LATER),
        (3, "b", 200, "first", EARLIER),
        (4, "b//", 200, "second", EARLIER),
        (5, "b.md", 404, "not found", LATER),
        (6, "c", None, "partial", LATER),
    ]
    pages_df = jobs.resolve_pages(spark, write_tables(tmp_path, landed_pages=attempts))
    assert collect_by_key(pages_df, "base_url", "fetch_id", "is_markdown", "body") == {
        "a": (1, True, ""),
        "b": (4, False, "second"),
        "c": (None, True, ""),
    }


def test_categories_are_forward_filled_and_ids_use_the_page_bundle(spark, tmp_path):
    body = (
        make_listing_row("2026_01/bcr-1", " <b>HIGH</b>\xa0")
        + make_html_row("<strong> SQL </strong>")
        + make_html_row("**Notes**")
        + make_html_row(
            "[](/release-notes/bcr-bundles/2025_09/bcr-2) <b>no label</b>",
            "Low to medium",
        )
        + make_html_row("\xa0**Security**\n")
        + make_listing_row("2026_01/bcr-1")
    )
    data_dir = write_tables(
        tmp_path, landed_pages=make_fetch_rows({"2026_01_bundle": body})
    )
    assert collect_by_key(
        jobs.bundle_notice_rows(spark, data_dir),
        "row_no",
        "bcr_id",
        "category",
        "impact",
        "docs_url",
    ) == {
        1: ("2026_01/bcr-1", "General", "High", DOCS_ROOT + "2026_01/bcr-1"),
        2: ("2026_01/bcr-2", "SQL", "TBD", DOCS_ROOT + "2025_09/bcr-2"),
        3: ("2026_01/bcr-1", "Security", "Low", DOCS_ROOT + "2026_01/bcr-1"),
    }


def test_report_and_diagnostics_distinguish_missing_from_unparsable_pages(
    spark, tracker
):
    assert collect_by_key(
        jobs.sync_report(spark, tracker),
        "bundle_id",
        "outcome",
        "parsed_rows",
        "new_notices",
    ) == {
        "2026_01": ("OK", 3, 1),
        "2026_02": ("OK", 1, 0),
        "2026_03": ("WARN", 0, 0),
        "2026_04": ("ERROR", 0, 0),
    }
    diagnostics = collect_by_key(
        jobs.parse_diagnostics(spark, tracker), "bundle_id", "link_count", "snippet"
    )
    assert diagnostics == {"2026_03": (1, "moved to /bcr-7 and /bcr-x")}


def test_sync_upserts_and_backfills_notices_and_is_idempotent(
    spark, tracker, store_dir
):
    synced_df = jobs.sync_active_bundles(
        spark, tracker, user="ops", store_dir=store_dir
    )
    assert collect_by_key(
        synced_df,
        "bcr_id",
        "bundle_status",
        "title",
        "description",
        "impact_default",
        "dbd",
    ) == {
        "2026_01/bcr-1": ("Stale", "One", "Text of one", None, None),
        "2026_01/bcr-2": ("Enabled", "Two", "Text of two", "High", "May 3, 2026"),
        "2026_02/bcr-3": ("Enabled", "Only a title", "old", None, None),
        "2026_02/bcr-4": ("Stale", "Four", None, None, None),
        "2026_03/bcr-5": ("Stale", "Five", None, None, None),
    }
    rerun_df = jobs.sync_active_bundles(
        spark, tracker, now=datetime(2026, 4, 8), store_dir=store_dir
    )
    assert collect_by_key(rerun_df, "bcr_id", "fetched_at") == collect_by_key(
        synced_df, "bcr_id", "fetched_at"
    )
    store = Store(spark, store_dir)
    assert collect_by_key(
        store.read(ASSESSMENTS),
        "bcr_id",
        "nonprod_status",
        "risk_accepted",
        "last_updated_by",
    ) == {
        "2026_01/bcr-1": (None, None, None),
        "2026_01/bcr-2": ("Not Started", False, "ops"),
    }
    assert len(collect_by_key(store.read(ASSESSMENTS), "assessment_id")) == 2
    assert get_setting(store.read(SETTINGS), LAST_REFRESH) == NOW.isoformat()


def test_initial_load_overwrites_existing_store(spark, tracker, store_dir):
    jobs.load_historical_bundles(spark, tracker, store_dir=store_dir)
    loaded_df = jobs.first_registry_load(spark, tracker, store_dir=store_dir)
    assert collect_by_key(
        loaded_df, "bundle_id", "notice_count", "high", "low", "with_description"
    ) == {
        "2026_01": (2, 1, 1, 2),
        "2026_02": (1, 0, 1, 0),
    }
    assert collect_by_key(
        tracker_table_counts(spark, tracker, store_dir), "table_name", "row_count"
    ) == {
        "notice_registry": 3,
        "assessments": 3,
        "detection_queries": 0,
        "detection_results": 0,
        "regression_snapshots": 0,
        "settings": 1,
    }


def test_historical_load_rejects_invalid_bundle_ids_and_is_idempotent(
    spark, tracker, store_dir
):
    for _ in range(2):
        loaded_df = jobs.load_historical_bundles(spark, tracker, store_dir=store_dir)
        assert collect_by_key(loaded_df, "bcr_id", "bundle_status", "title") == {
            "2025_07/bcr-9": ("Enforced", "BCR-9"),
            "2026_02/bcr-3": (None, "BCR-3"),
            "2026_02/bcr-4": ("Stale", "Four"),
        }
    store = Store(spark, store_dir)
    assert collect_by_key(store.read(REJECTED_EVENTS), "event_id", "subject") == {
        4: "2025-07",
        5: None,
    }
    assert set(collect_by_key(store.read(ASSESSMENTS), "bcr_id")) == {
        "2026_01/bcr-1",
        "2025_07/bcr-9",
    }


def test_unneeded_page_bodies_are_dropped_before_any_shuffle(spark, tracker):
    registry_df, pages_df = (
        read_table(spark, tracker, name) for name in (REGISTRY, "landed_pages")
    )
    with settings(spark, NO_BROADCASTS):
        plans = [
            get_physical_plan(build_page_updates(registry_df, pages_df)),
            get_physical_plan(jobs.html_synopsis(spark, tracker)),
        ]
    backfill_stage, html_stage = (
        plan[: plan.index("FileScan parquet [fetch_id")].rpartition("Exchange")[2]
        for plan in plans
    )
    assert "LeftSemi" in backfill_stage and re.search(
        r"CASE WHEN NOT .* THEN body", html_stage
    )


def test_backfill_with_limit_selects_latest_candidates(spark, tracker, caplog):
    caplog.set_level("INFO", "quaywatch")
    outcomes = collect_by_key(
        jobs.backfill_descriptions(spark, tracker, limit=1),
        "bcr_id",
        "title",
        "outcome",
    )
    assert outcomes["2026_02/bcr-3"] == ("Only a title", "updated")
    assert outcomes["2026_01/bcr-1"] == ("BCR-1", "not_selected")
    assert "updated 1 of 1" in caplog.text


def test_refetch_overwrites_even_with_empty_synopsis_and_is_idempotent(
    spark, tracker, store_dir
):
    refetched_df = jobs.refetch_descriptions(spark, tracker, store_dir=store_dir)
    assert collect_by_key(refetched_df, "bcr_id", "description", "outcome") == {
        "2026_01/bcr-1": ("Text of one", "updated"),
        "2026_02/bcr-3": ("", "updated"),
        "2026_02/bcr-4": (None, "not_selected"),
        "2026_03/bcr-5": (None, "skipped"),
    }
    first_run_df = Store(spark, store_dir).read(REGISTRY)
    jobs.refetch_descriptions(spark, tracker, store_dir=store_dir)
    assert_same_rows(Store(spark, store_dir).read(REGISTRY), first_run_df)


def test_forms_create_unbundled_notices_without_duplicates(spark, tmp_path, store_dir):
    events = [
        make_event(
            1, "add_unbundled", minute=5, form={"title": "Later", "case_id": "Case-1"}
        ),
        make_event(
            2,
            "add_unbundled",
            minute=1,
            form={"title": " Earlier ", "case_id": " Case-1\xa0", "docs_url": ""},
        ),
        make_event(
            3,
            "add_unbundled",
            form={"title": " A Very\xa0Long Title That Goes On And On", "case_id": " "},
        ),
        make_event(
            4, "add_unbundled", form={"title": "Typed again", "case_id": "known"}
        ),
        make_event(5, "add_unbundled", form={"title": "\t", "case_id": "untitled"}),
        make_event(6, "add_unbundled"),
    ]
    existing_notices = [make_notice("unbundled/known", title="Stored")]
    data_dir = write_tables(
        tmp_path / "data",
        notice_events=events,
        notice_registry=existing_notices,
        assessments=[],
    )
    expected = {
        "unbundled/Case-1": " Earlier ",
        "unbundled/a_very\xa0long_title_that_goes_on": " A Very\xa0Long Title That Goes On And On",
        "unbundled/known": "Stored",
    }
    for _ in range(2):
        registry_df = jobs.add_unbundled_notices(spark, data_dir, store_dir=store_dir)
        assert collect_by_key(registry_df, "bcr_id", "title") == expected
    assert {row["docs_url"] for row in collect_rows(registry_df)} == {None}
    store = Store(spark, store_dir)
    assert set(collect_by_key(store.read(ASSESSMENTS), "bcr_id")) == set(expected)
    assert set(collect_by_key(store.read(REJECTED_EVENTS), "event_id")) == {5, 6}
