SELECT
    bcr_id, start_time::DATE AS query_date,
    count(*) AS affected_queries, count(error_code) AS failed_queries, max(start_time) AS last_seen
FROM {{pattern_matches}}
GROUP BY ALL
