SELECT *, coalesce(100 * affected_queries / nullif(total_queries, 0), 0) AS affected_pct
FROM (
    SELECT
        bcr_id, window_days,
        (SELECT count(*) FROM query_history WHERE start_time >= DATE '2026-04-01' - window_days) AS total_queries,
        (
            SELECT count(*) FROM {{pattern_matches}} m
            WHERE m.bcr_id = q.bcr_id AND start_time >= DATE '2026-04-01' - window_days
        ) AS affected_queries
    FROM (SELECT bcr_id, unnest([1, 7, 30]) AS window_days FROM detection_queries WHERE match_pattern IS NOT NULL) q
)
