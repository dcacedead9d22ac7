"""The descriptions and model replies in these tests are synthetic."""

import json
import re
from collections import defaultdict

from quaywatch.plans.briefs import jobs
from quaywatch.plans.briefs.prompts import BRIEF_FIELDS
from quaywatch.plans.briefs.writing import ATTEMPTS_TABLE
from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.sources.schemas import ASSESSMENTS
from quaywatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_notice,
    collect_rows,
    query_duckdb,
    table_rows,
    write_tables,
)

MENU = "All release notes | Client versions"


def contains_in_order(text: str, substrings: list[str]) -> bool:
    return (
        re.search(".*?".join(map(re.escape, substrings)), text, re.DOTALL) is not None
    )


def drop_column(rows: list[dict], column: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def test_sample_brief_prompts_contain_input_fields(spark, sample_dir):
    rows = collect_rows(jobs.brief_prompts(spark, sample_dir))
    assert_same_rows(
        drop_column(rows, "prompt"),
        query_duckdb(sample_dir, load_portable_sql("brief_ingredients")),
    )
    for row in rows:
        assert all(
            row[name] in row["prompt"]
            for name in ("title", "category", "impact", "ebd", "context", "examples")
        )
        assert contains_in_order(
            row["prompt"], ["KEY: value", *(f"\n{key}: " for key in BRIEF_FIELDS)]
        )


def test_sample_detection_prompts_contain_input_fields_in_order(spark, sample_dir):
    rows = collect_rows(jobs.detection_prompts(spark, sample_dir))
    expected = query_duckdb(sample_dir, load_portable_sql("detection_ingredients"))
    assert_same_rows(drop_column(rows, "prompt"), drop_column(expected, "pieces"))
    substrings_by_id = {row["bcr_id"]: row["pieces"] for row in expected}
    for row in rows:
        assert contains_in_order(
            row["prompt"],
            [*substrings_by_id[row["bcr_id"]], "last 7 days", "affected against total"],
        )


def test_sample_briefs_use_latest_recorded_reply(spark, sample_dir):
    replies = [
        row
        for row in table_rows(sample_dir, "notice_events")
        if row["event_kind"] == "brief_reply"
    ]
    latest_replies = {
        row["subject"]: row
        for row in sorted(
            replies, key=lambda row: (row["occurred_at"], row["event_id"])
        )
    }
    fields_by_event = defaultdict(dict)
    for row in query_duckdb(sample_dir, load_portable_sql("parse_brief_replies")):
        fields_by_event[row["event_id"]][row["field_name"]] = row["field_value"]
    briefs = {
        row["bcr_id"]: row["coe_brief"] for row in table_rows(sample_dir, "assessments")
    }
    polluted_ids = {
        row["bcr_id"]
        for row in query_duckdb(sample_dir, load_portable_sql("description_quality"))
        if row["polluted"]
    }
    described_ids = {
        row["bcr_id"]
        for row in table_rows(sample_dir, "notice_registry")
        if row["description"] is not None
    }

    def get_expected_attempt(bcr_id: str) -> tuple:
        if latest_replies.get(bcr_id, {}).get("payload") is None:
            return "failed", 0, None, None
        fields = fields_by_event[latest_replies[bcr_id]["event_id"]]
        outcome = (
            "empty" if not fields else "saved" if bcr_id in briefs else "no_assessment"
        )
        return (
            outcome,
            len(fields),
            fields.get("PRIORITY"),
            fields if outcome == "saved" else None,
        )

    actual = {
        bcr_id: (
            row["outcome"],
            row["field_count"],
            row["priority"],
            json.loads(row["coe_brief"] or "null"),
        )
        for bcr_id, row in collect_by_key(
            jobs.generate_missing_briefs(spark, sample_dir), "bcr_id"
        ).items()
    }
    assert actual == {
        bcr_id: get_expected_attempt(bcr_id)
        for bcr_id in described_ids - polluted_ids
        if briefs.get(bcr_id) is None
    }


def test_custom_generator_writes_briefs_and_rerun_skips_saved_briefs(spark, tmp_path):
    descriptions = {
        "good": "fine",
        "chatty": "ramble",
        "down": "outage",
        "loose": "",
        "done": "fine",
        "menu": MENU,
    }
    assessments = [
        {"bcr_id": name, "assessment_id": 1}
        for name in ("good", "chatty", "down", "menu")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        notice_registry=[
            make_notice("bare"),
            *(
                make_notice(name, description=text)
                for name, text in descriptions.items()
            ),
        ],
        assessments=[
            *assessments,
            {"bcr_id": "done", "assessment_id": 2, "coe_brief": ""},
        ],
    )

    def fake_generator(prompt: str) -> str:
        if "outage" in prompt:
            raise TimeoutError("no answer")
        return (
            "Happy to help"
            if "ramble" in prompt
            else "```\npriority: high\nDIAGNOSTIC: None\n```"
        )

    def run_job(**options) -> dict:
        attempts_df = jobs.generate_missing_briefs(
            spark,
            data_dir,
            fake_generator,
            store_dir=str(tmp_path / "store"),
            **options,
        )
        return collect_by_key(attempts_df, "bcr_id", "outcome")

    unsaved_outcomes = {"chatty": "empty", "down": "failed", "loose": "no_assessment"}
    assert run_job() == {"good": "saved", **unsaved_outcomes}
    store = Store(spark, tmp_path / "store")
    assert (
        collect_by_key(store.read(ATTEMPTS_TABLE), "bcr_id", "failure")["down"]
        == "TimeoutError: no answer"
    )
    assert store.read(ASSESSMENTS).count() == 5
    parsed_df = jobs.stored_brief_fields(spark, data_dir, store.root)
    assert collect_by_key(parsed_df, "bcr_id", "priority", "diagnostic") == {
        "good": ("HIGH", None)
    }
    assert run_job() == unsaved_outcomes
    assert run_job(rewrite=True) == {
        "good": "saved",
        "done": "saved",
        **unsaved_outcomes,
    }


def test_only_valid_non_empty_json_objects_are_parsed(spark, tmp_path):
    valid_briefs = {
        '{"ACTION": "a\\n\\"b", "PRIORITY": ""}': 'a\n"b',
        '{"action": "x"}': None,
        '{"ACTION": null}': None,
    }
    invalid_briefs = [
        "",
        "{}",
        '[{"ACTION": "x"}]',
        '{"ACTION": "cut',
        '{"ACTION": "x"} and more',
        "{'ACTION': 'x'}",
        '"x"',
    ]
    assessments = [
        {"bcr_id": brief, "assessment_id": 1, "coe_brief": brief}
        for brief in [*valid_briefs, *invalid_briefs]
    ]
    parsed_df = jobs.stored_brief_fields(
        spark, write_tables(tmp_path, assessments=assessments)
    )
    assert collect_by_key(parsed_df, "bcr_id", "recommended_action") == valid_briefs
    assert set(collect_by_key(parsed_df, "bcr_id", "priority").values()) == {"TBD"}
