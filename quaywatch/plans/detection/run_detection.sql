SELECT
    bcr_id,
    count(query_id) AS affected_count,
    affected_count > 0 AS affected,
    affected_count || ' rows matched in Last 7 days' || CASE
        WHEN NOT affected THEN ''
        ELSE ' | Examples: '
            || list_aggregate(list(left(query_text, 200) ORDER BY start_time DESC, query_id)[:3], 'string_agg', ' /// ')
    END AS signal_summary
FROM detection_queries
LEFT JOIN (SELECT * FROM {{pattern_matches}} WHERE start_time >= TIMESTAMP '2026-03-25 00:00:00') USING (bcr_id)
WHERE match_pattern IS NOT NULL
GROUP BY bcr_id
