WITH runs AS (
    SELECT * FROM generate_series(TIMESTAMP '2026-03-30 06:00:00', TIMESTAMP '2026-04-01 06:00:00', INTERVAL 1 DAY) r (run_at)
),
seen AS (
    SELECT bcr_id, run_at, query_id, m.query_text, m.start_time
    FROM {{pattern_matches}} m
    JOIN (SELECT query_id, visible_at AS arrived FROM query_history) USING (query_id)
    JOIN runs ON arrived <= run_at AND m.start_time >= run_at::DATE - 7
),
scheduled AS (
    SELECT
        bcr_id, run_at, 'SCHEDULER' AS run_by, count(query_id) AS affected_count,
        affected_count || ' rows matched in Last 7 days' || CASE
            WHEN affected_count = 0 THEN ''
            ELSE ' | Examples: '
                || list_aggregate(list(left(query_text, 200) ORDER BY start_time DESC, query_id)[:3], 'string_agg', ' /// ')
        END AS signal_summary,
        any_value(coalesce(run_sql, q.detection_sql)) AS detection_sql
    FROM (SELECT * FROM detection_queries, runs WHERE match_pattern IS NOT NULL) q
    LEFT JOIN (SELECT * FROM {{rewrite_lookback}} WHERE window_days = 7) USING (bcr_id)
    LEFT JOIN seen USING (bcr_id, run_at)
    GROUP BY bcr_id, run_at
)
SELECT
    bcr_id,
    (row_number() OVER (PARTITION BY bcr_id ORDER BY run_at DESC, event_id DESC NULLS FIRST))::INTEGER AS run_no,
    run_at, run_by, affected_count,
    CASE WHEN affected_count > 0 THEN 'affected' ELSE 'unaffected' END AS verdict,
    signal_summary, notes, detection_sql
FROM (SELECT * FROM scheduled UNION ALL BY NAME SELECT * EXCLUDE (run_no, verdict) FROM {{detection_history}})
QUALIFY run_no <= 20
