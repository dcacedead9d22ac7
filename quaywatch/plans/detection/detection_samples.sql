SELECT
    bcr_id, query_id,
    (row_number() OVER (PARTITION BY bcr_id ORDER BY start_time DESC, query_id))::INTEGER AS sample_no,
    start_time, user_name, query_text
FROM {{pattern_matches}}
WHERE start_time >= TIMESTAMP '2026-03-25 00:00:00'
QUALIFY sample_no <= 200
