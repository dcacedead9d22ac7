"""The saved queries and model responses in these tests are synthetic, and some are intentionally invalid."""

import re
from datetime import datetime, timedelta
from itertools import count, product
from pathlib import Path

import pytest

from quaywatch.defaults import NOW
from quaywatch.plans.detection import execution, jobs
from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.sources.schemas import (
    DETECTION_QUERIES,
    DETECTION_RESULTS,
    REJECTED_EVENTS,
)
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_event,
    create_df,
    make_notice,
    get_pushed_filters,
    collect_rows,
    query_duckdb,
    table_rows,
    write_tables,
)

WEEK_START = datetime(2026, 3, 25)
RECENT_QUERIES_SQL = "SELECT query_id FROM query_history WHERE start_time >= DATEADD('day', -365, CURRENT_DATE())"
HISTORY = [
    {
        "query_id": "old",
        "query_text": "select to_char(0)",
        "start_time": WEEK_START - timedelta(microseconds=1),
    },
    {
        "query_id": "edge",
        "query_text": "SELECT\nTO_CHAR(1)",
        "start_time": WEEK_START,
        "error_code": "",
    },
    {"query_id": "b", "query_text": "to-char b", "start_time": NOW},
    {"query_id": "a", "query_text": "x" * 300 + "to_char", "start_time": NOW},
    {"query_id": "null", "start_time": NOW},
]


def replay_query_events(data_dir: str) -> list[dict]:
    """Return the expected detection queries by replaying save and approve events in order."""
    columns = (
        "bcr_id",
        "detection_sql",
        "match_pattern",
        "generated_by",
        "approved",
        "approved_by",
    )
    queries = {row["bcr_id"]: row for row in table_rows(data_dir, "detection_queries")}
    known_ids = {row["bcr_id"] for row in table_rows(data_dir, "notice_registry")}
    events = {
        (row["occurred_at"], row["event_id"]): row
        for row in table_rows(data_dir, "notice_events")
    }
    for _, event in sorted(events.items()):
        subject = event["subject"]
        if (
            event["event_kind"] == "save_query"
            and subject in known_ids
            and (event["payload"] or "").strip()
        ):
            queries.setdefault(subject, {"bcr_id": subject}).update(
                detection_sql=event["payload"],
                match_pattern=(event["detection"] or {}).get("match_pattern"),
                generated_by="assistant",
                approved=False,
            )
        elif (
            event["event_kind"] == "approve_query"
            and subject in queries
            and not queries[subject]["approved"]
        ):
            queries[subject].update(approved=True, approved_by=event["actor"])
    return [{name: row.get(name) for name in columns} for row in queries.values()]


def test_sample_saves_and_approvals_match_event_replay(spark, sample_dir):
    assert_same_rows(
        jobs.save_and_approve_queries(spark, sample_dir),
        replay_query_events(sample_dir),
    )


def test_all_short_save_and_approve_sequences_match_event_replay(spark, tmp_path):
    initial_states = {
        "absent": None,
        "unknown": {"approved": None},
        "open": {"approved": False},
        "done": {"approved": True},
    }
    sequences = [
        steps
        for length in range(6)
        for steps in product(("save", "blank", "approve"), repeat=length)
    ]
    registry, queries, events, ids = [], [], [], count()
    for (state_name, state), steps in product(initial_states.items(), sequences):
        bcr_id = "/".join([state_name, *steps])
        registry += [] if state_name == "unknown" else [make_notice(bcr_id)]
        queries += (
            [
                {
                    "bcr_id": bcr_id,
                    "detection_id": next(ids),
                    "approved_by": "earlier",
                    **state,
                }
            ]
            if state
            else []
        )
        for index, step in enumerate(steps):
            kind = "approve_query" if step == "approve" else "save_query"
            payload = " " if step == "blank" else str(index)
            actor = None if index == 3 else f"user {index}"
            events += [
                make_event(
                    next(ids), kind, bcr_id, index // 2, payload=payload, actor=actor
                )
            ] * (1 + index % 2)
    tables = {
        "notice_registry": registry,
        "detection_queries": queries,
        "notice_events": events[::-1],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert_same_rows(
            jobs.save_and_approve_queries(spark, data_dir, store_dir),
            replay_query_events(data_dir),
        )
    stored = collect_by_key(
        Store(spark, store_dir).read(DETECTION_QUERIES),
        "detection_id",
        "bcr_id",
        "created_at",
    )
    assert all(
        stored[query["detection_id"]] == (query["bcr_id"], None) for query in queries
    )
    reasons = collect_by_key(
        Store(spark, store_dir).read(REJECTED_EVENTS), "event_id", "reason"
    )
    assert set(reasons.values()) == {"unknown notice", "query is blank"}


def test_events_split_across_two_batches_match_event_replay(spark, tmp_path):
    registry = []
    queries = []
    batches = ([], [])
    ids = count()
    batched_sequences = product(
        product(("save_query", "approve_query"), (0, 1)), repeat=4
    )
    for index, (approved, steps) in enumerate(
        product(("absent", False, True), batched_sequences)
    ):
        registry.append(make_notice(bcr_id := f"b/{index}"))
        if approved != "absent":
            queries.append(
                {
                    "bcr_id": bcr_id,
                    "detection_id": index,
                    "approved": approved,
                    "approved_by": "earlier",
                }
            )
        for minute, (kind, batch_id) in enumerate(steps):
            batches[batch_id].append(
                make_event(
                    next(ids),
                    kind,
                    bcr_id,
                    minute,
                    payload=str(minute),
                    actor=f"user {minute}",
                )
            )
    data_dir = write_tables(
        tmp_path / "data", notice_registry=registry, detection_queries=queries
    )
    store_dir = str(tmp_path / "store")
    detection_ids = []
    for batch in batches:
        write_tables(tmp_path / "data", notice_events=batch)
        assert_same_rows(
            jobs.save_and_approve_queries(spark, data_dir, store_dir),
            replay_query_events(data_dir),
        )
        detection_ids.append(
            collect_by_key(
                Store(spark, store_dir).read(DETECTION_QUERIES),
                "detection_id",
                "bcr_id",
            )
        )
    assert detection_ids[0].items() < detection_ids[1].items()


@pytest.fixture
def watched(tmp_path):
    queries = [
        {
            "bcr_id": "hit",
            "match_pattern": "%TO_char%",
            "detection_sql": RECENT_QUERIES_SQL,
        },
        {
            "bcr_id": "miss",
            "match_pattern": "to_char",
            "detection_sql": "SELECT * FROM nowhere",
        },
        {"bcr_id": "unwatched", "detection_sql": " "},
    ]
    registry = [
        make_notice("hit", ebd="3/25/2026"),
        make_notice("miss", ebd="April 1 2026"),
        make_notice("unwatched", ebd="1/2026"),
    ]
    return write_tables(
        tmp_path / "data",
        detection_queries=queries,
        query_history=HISTORY,
        notice_registry=registry,
    )


def test_each_run_is_logged_with_the_sql_for_its_window(spark, watched, tmp_path):
    store_dir = str(tmp_path / "store")
    assert collect_by_key(
        jobs.run_detection(spark, watched, store_dir=store_dir),
        "bcr_id",
        "affected",
        "signal_summary",
    ) == {
        "hit": (
            True,
            f"3 rows matched in Last 7 days | Examples: {'x' * 200} /// to-char b /// SELECT\nTO_CHAR(1)",
        ),
        "miss": (False, "0 rows matched in Last 7 days"),
    }
    daily_df = jobs.run_detection(
        spark, watched, days=1, user="ops", store_dir=store_dir
    )
    assert (
        collect_by_key(daily_df, "bcr_id", "signal_summary")["miss"]
        == "0 rows matched in Last 1 day"
    )
    run_log_df = (
        Store(spark, store_dir).read(DETECTION_RESULTS).filter("bcr_id = 'hit'")
    )
    assert collect_by_key(
        run_log_df, "run_by", "run_at", "affected_count", "detection_sql"
    ) == {
        "scheduler": (NOW, 3, RECENT_QUERIES_SQL.replace("365", "7")),
        "ops": (NOW, 2, RECENT_QUERIES_SQL.replace("365", "1")),
    }
    with pytest.raises(ValueError, match="window"):
        jobs.run_detection(spark, watched, days=2)


def test_post_enforcement_window_includes_enforcement_date(spark, watched):
    comparison_df = jobs.errors_around_enforcement(spark, watched)
    assert collect_by_key(
        comparison_df,
        "bcr_id",
        "queries_before",
        "rate_before_pct",
        "queries_after",
        "rate_after_pct",
    ) == {
        "hit": (1, 0.0, 1, 100.0),
        "miss": (0, None, 0, None),
    }
    assert re.search(
        r"OrEqual\(start_time,2026-03-18.*LessThan\(start_time,2026-04-08",
        get_pushed_filters(comparison_df),
    )


def test_blast_radius_is_zero_for_empty_window(spark, watched):
    rows = collect_rows(jobs.blast_radius(spark, watched, now=datetime(2027, 1, 1)))
    assert [
        (row["total_queries"], row["affected_queries"], row["affected_pct"])
        for row in rows
    ] == [(0, 0, 0.0)] * 6


def test_detection_history_deduplicates_results_and_returns_latest_twenty(
    spark, tmp_path
):
    events = [
        make_event(event_id, "save_result", "b/1", minute=event_id // 2)
        for event_id in range(25)
    ] * 2
    data_dir = write_tables(
        tmp_path / "data", notice_events=[*events, make_event(99, "save_result")]
    )
    for _ in range(2):
        results_df = jobs.detection_history(spark, data_dir, str(tmp_path / "store"))
        assert collect_by_key(results_df, "run_no", "event_id") == {
            run_no: 25 - run_no for run_no in range(1, 21)
        }
    assert Store(spark, tmp_path / "store").read(DETECTION_RESULTS).count() == 25


def test_run_log_respects_arrival_time_and_is_idempotent(spark, tmp_path):
    run_times = [
        datetime(2026, 3, 30, 6) + timedelta(days=offset) for offset in range(3)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        detection_queries=[
            {"bcr_id": bcr_id, "match_pattern": "%"} for bcr_id in ("b/1", "b/2")
        ],
        query_history=[
            {
                "query_id": "q",
                "query_text": "q",
                "start_time": run_times[0],
                "visible_at": run_times[1],
            }
        ],
        notice_events=[
            make_event(1, "save_result", "b/1", actor="by hand")
            | {"occurred_at": run_times[1]}
        ],
    )
    for _ in range(2):
        assert (
            jobs.detection_run_log(
                spark, data_dir, store_dir=str(tmp_path / "store")
            ).count()
            == 7
        )
    results_df = jobs.stored_detection_results(spark, str(tmp_path / "store"), "b/1")
    assert collect_by_key(results_df, "run_no", "run_at", "run_by", "verdict") == {
        1: (run_times[2], "SCHEDULER", "affected"),
        2: (run_times[1], "SCHEDULER", "affected"),
        3: (run_times[1], "by hand", "unaffected"),
        4: (run_times[0], "SCHEDULER", "unaffected"),
    }


def test_filter_queries_with_limits_share_one_scan_with_predicate_pushdown(
    spark, watched, monkeypatch
):
    scans = []
    history_df = read_table(spark, watched, "query_history")
    shared_scan = execution.shared_scan
    monkeypatch.setattr(
        execution,
        "shared_scan",
        lambda *args: scans.append(shared_scan(*args)) or scans[-1],
    )
    monkeypatch.delattr(execution, "_run_alone")
    expected_counts = {
        RECENT_QUERIES_SQL.replace("365", "7")
        + " AND query_text ILIKE '%to_char%' LIMIT 200": 3,
        RECENT_QUERIES_SQL.replace("365", "1")
        + "\nORDER BY start_time DESC\nLIMIT 2;": 2,
        RECENT_QUERIES_SQL.replace("365", "2") + " -- LIMIT 1": 3,
    }
    runs_df = execution.execute_statements(
        create_df(spark, "run_sql string", zip(expected_counts)), history_df, NOW
    )
    assert collect_by_key(runs_df, "run_sql", "row_count") == expected_counts
    assert len(
        scans
    ) == 1 and "GreaterThanOrEqual(start_time,2026-03-25" in get_pushed_filters(
        scans[0]
    )
    predicates = [
        "start_time >= DATE '2026-04-01' OR query_id = 'old'",
        "start_time >= DATE '2026-04-01'",
    ]
    assert tuple(shared_scan(predicates, history_df).first()) == (4, 3)


def test_history_only_mode_rejects_other_tables(spark):
    spark.range(1).createOrReplaceTempView("private")
    allowed_query = "WITH mine AS (TABLE query_history) SELECT * FROM mine"
    forbidden_queries = [
        "TABLE private",
        "SELECT * FROM query_history WHERE EXISTS (SELECT 1 FROM private)",
    ]
    statements_df = create_df(
        spark, "run_sql string", zip([allowed_query, *forbidden_queries])
    )
    history_df = create_df(spark, "query_history", HISTORY)
    errors = collect_by_key(
        execution.execute_statements(statements_df, history_df, NOW, history_only=True),
        "run_sql",
        "error",
    )
    spark.catalog.dropTempView("private")
    assert errors == {allowed_query: None} | dict.fromkeys(
        forbidden_queries, "detection queries may not read private"
    )


def test_to_spark_sql_preserves_literals_and_comments():
    unchanged = "-- it's current_date\n'CURRENT_DATE() DATEADD(''days'', ;' "
    sql = unchanged + 'DateAdd ( "Days" , -1, current_date) < Current_Timestamp( ) ;\n'
    translated = (
        "DATEADD(DAY, -1, DATE '2026-04-01') < TIMESTAMP_NTZ '2026-04-01 12:00:00' "
    )
    assert execution.to_spark_sql(sql, NOW) == unchanged + translated


@pytest.mark.parametrize("per_scan", [500, 3])
def test_statement_failures_are_isolated_and_execution_is_read_only(
    spark, watched, per_scan
):
    prefix = "SELECT query_id FROM query_history WHERE "
    expected_counts = {
        prefix + "query_text ILIKE '%to_char%';": 4,
        prefix + "query_text = 'select limit' -- a remark": 0,
        prefix + "query_history.error_code IS NULL": 4,
        prefix + "true LIMIT 2": 2,
        prefix + "true UNION ALL VALUES ('more')": 6,
        "SELECT DISTINCT start_time FROM query_history WHERE true": 3,
        "SELECT count(*) FROM query_history WHERE false": 1,
        "WITH few AS (SELECT * FROM query_history WHERE query_id < 'c') SELECT * FROM few": 2,
    }
    invalid = [
        prefix + "no_such_column = 1",
        prefix + "CAST(query_id AS INT) = 1",
        prefix + "(",
        "DROP VIEW precious",
    ]
    invalid += [
        "SELECT no_such_column FROM query_history WHERE true",
        "SHOW PARAMETERS",
    ]
    invalid += [prefix + "reflect('java.lang.Integer', 'parseInt', query_id) = '1'"]
    invalid += [
        "SELECT 1/0 AS x FROM query_history",
        "SELECT CAST(query_text AS INT) FROM query_history",
    ]
    invalid += [
        prefix + "true) + count_if(true",
        "SELECT 1) UNION (SELECT 2",
        "SELECT TRANSFORM(1) USING 'cat'",
    ]
    path = f"parquet.`{watched}/query_history.parquet`"
    invalid += [
        f"SELECT * FROM {path}",
        f"WITH a AS (TABLE {path}) TABLE a",
        prefix + f"EXISTS (SELECT 1 FROM {path})",
    ]
    invalid += [
        f"SELECT * FROM IDENTIFIER('{path}')",
        f"SELECT * FROM IDENTIFIER('' || '{path}')",
    ]
    invalid += [
        f"SELECT {'1, ' * 30}{name}('java.lang.Math', 'random')"
        for name in ("`Java_Method`", "try_reflect")
    ]
    invalid += ["SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')"]
    spark.range(1).createOrReplaceTempView("precious")
    statements_df = create_df(
        spark, "run_sql string", [(sql,) for sql in [*expected_counts, *invalid]]
    )
    runs_df = execution.execute_statements(
        statements_df, create_df(spark, "query_history", HISTORY), NOW, per_scan
    )
    assert collect_by_key(
        runs_df, "run_sql", "row_count"
    ) == expected_counts | dict.fromkeys(invalid)
    assert {
        sql
        for sql, error in collect_by_key(runs_df, "run_sql", "error").items()
        if error
    } == set(invalid)
    assert [table.name for table in spark.catalog.listTables()] == ["precious"]
    spark.catalog.dropTempView("precious")


def test_corrupt_history_file_raises_instead_of_reporting_query_errors(spark, watched):
    (Path(watched) / "query_history.parquet" / "damaged.parquet").write_text(
        "not Parquet, on purpose"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.execute_detection_sql(spark, watched)


def test_sample_sql_row_counts_equal_pattern_match_counts(spark, sample_dir):
    runs = collect_by_key(jobs.execute_detection_sql(spark, sample_dir), "bcr_id")
    pattern_counts = {
        row["bcr_id"]: row["affected_count"]
        for row in query_duckdb(sample_dir, load_portable_sql("run_detection"))
    }
    comparable_ids = [
        query["bcr_id"]
        for query in table_rows(sample_dir, "detection_queries")
        if query["bcr_id"] in runs
        and runs[query["bcr_id"]]["run_sql"].endswith(
            f"DATEADD('day', -7, CURRENT_DATE())\n  AND query_text ILIKE '{query['match_pattern']}'"
        )
    ]
    assert len(comparable_ids) > 10
    assert all(
        runs[bcr_id]["row_count"] == pattern_counts[bcr_id] for bcr_id in comparable_ids
    )
    assert all(
        (run["row_count"] is None) != (run["error"] is None) for run in runs.values()
    )


@pytest.mark.parametrize(
    ("reply", "repaired", "row_count"),
    [
        ("```sql\nSELECT * FROM query_history;\n```", True, 5),
        ("SELECT * FROM elsewhere", False, None),
        ("", False, None),
    ],
)
def test_proposed_sql_repair_is_validated_by_execution(
    spark, watched, reply, repaired, row_count
):
    def stub_model(prompt: str) -> str:
        return (
            reply
            if "SELECT * FROM nowhere" in prompt and "TABLE_OR_VIEW_NOT_FOUND" in prompt
            else "SELECT 1"
        )

    [repair] = collect_rows(jobs.repair_detection_sql(spark, watched, stub_model))
    assert (repair["bcr_id"], repair["repaired"], repair["row_count"]) == (
        "miss",
        repaired,
        row_count,
    )
    assert (repair["remaining_error"] is None) == repaired
