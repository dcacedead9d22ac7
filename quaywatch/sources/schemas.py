"""Schemas of the input and stored tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "positions": """
        position_id bigint, account_id bigint, security_id bigint, trade_date date, quantity int,
        market_value decimal(12,2), cost_basis decimal(12,2)
    """,
    "securities": """
        security_id bigint, cusip string, security_name string, asset_class string, sector string, currency string
    """,
    "lookup_requests": """
        request_id bigint, account_id bigint, trade_date date, mix_draw double
    """,
    "benchmark_results": """
        run_id string, run_timestamp string, warehouse_name string, warehouse_type string, concurrency_level int,
        query_type string, thread_id int, query_start string, query_end string, latency_ms double, success string,
        error_message string, benchmark_mode string
    """,
    "query_history": """
        query_id string, query_text string, query_tag string, query_type string, warehouse_name string,
        warehouse_size string, user_name string, start_time timestamp_ntz, execution_time bigint,
        total_elapsed_time bigint, compilation_time bigint, queued_overload_time bigint,
        list_external_file_time bigint, rows_inserted bigint, credits_used_cloud_services decimal(18,9),
        error_code string, visible_at timestamp_ntz
    """,
    "query_attribution": """
        query_id string, query_tag string, warehouse_name string, start_time timestamp_ntz,
        credits_attributed_compute decimal(18,9)
    """,
    "staged_files": """
        file_path string, folder string, size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz
    """,
    "landed_pages": """
        fetch_id bigint, url string, http_status int, body string, fetched_at timestamp_ntz
    """,
    "notice_registry": """
        bcr_id string, bundle_id string, unbundled boolean, bundle_status string, category string, title string,
        description string, impact_default string, dbd string, ebd string, ge string, docs_url string,
        fetched_at timestamp_ntz
    """,
    "assessments": """
        bcr_id string, assessment_id bigint, bundle_id string, nonprod_status string, prod_status string,
        impact_override string, owner_name string, notes string, sign_off_date date, case_id string,
        risk_accepted boolean, coe_brief string, last_updated_by string, last_updated_at timestamp_ntz
    """,
    "detection_queries": """
        bcr_id string, detection_id bigint, detection_sql string, match_pattern string, generated_by string,
        approved boolean, approved_by string, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "notice_events": """
        event_id bigint, event_kind string, occurred_at timestamp_ntz, actor string, subject string, payload string,
        edit struct<
            effective_impact: string, nonprod_status: string, prod_status: string, owner_name: string, notes: string,
            sign_off_date: date, case_id: string, risk_accepted: boolean>,
        form struct<
            title: string, category: string, impact: string, ge: string, case_id: string, notes: string,
            docs_url: string>,
        detection struct<match_pattern: string, affected_count: bigint, note: string>
    """,
    "detection_results": """
        event_id bigint, bcr_id string, run_at timestamp_ntz, run_by string, affected_count bigint,
        signal_summary string, notes string, detection_sql string
    """,
    "regression_snapshots": """
        bundle_id string, snapshot_date date, total_queries bigint, error_count bigint, error_rate double,
        baseline_error_rate double, delta_vs_baseline double, created_at timestamp_ntz
    """,
    "settings": """
        setting_key string, setting_value string, updated_at timestamp_ntz
    """,
    "rejected_events": """
        event_id bigint, event_kind string, occurred_at timestamp_ntz, actor string, subject string, reason string
    """,
    "query_event_log": """
        event_id bigint, event_kind string, occurred_at timestamp_ntz, actor string, subject string, payload string,
        detection struct<match_pattern: string, affected_count: bigint, note: string>
    """,
    "detection_counts": """
        bcr_id string, query_date date, affected_queries bigint, failed_queries bigint, last_seen timestamp_ntz
    """,
    "benchmark_progress": """
        run_id string, warehouse_name string, concurrency_level int, succeeded bigint, failed bigint, avg_ms double,
        max_ms double
    """,
}
SCHEMAS["original_detection_queries"] = SCHEMAS["detection_queries"]

# Primary keys of the tables that jobs upsert into.
PRIMARY_KEYS = {
    "notice_registry": ["bcr_id"],
    "assessments": ["bcr_id"],
    "detection_queries": ["bcr_id"],
    "settings": ["setting_key"],
    "detection_counts": ["bcr_id", "query_date"],
    "benchmark_progress": ["run_id", "warehouse_name", "concurrency_level"],
}

# Tracker table names shared across packages.
REGISTRY = "notice_registry"
ASSESSMENTS = "assessments"
DETECTION_QUERIES = "detection_queries"
DETECTION_RESULTS = "detection_results"
SNAPSHOTS = "regression_snapshots"
SETTINGS = "settings"
REJECTED_EVENTS = "rejected_events"
APPLIED_EVENTS = "query_event_log"
ORIGINAL_QUERIES = "original_detection_queries"
