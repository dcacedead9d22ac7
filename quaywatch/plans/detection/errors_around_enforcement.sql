SELECT
    bcr_id, ebd_date,
    count(query_id) FILTER (offset_days BETWEEN -7 AND -1) AS queries_before,
    count(error_code) FILTER (offset_days BETWEEN -7 AND -1) AS errors_before,
    100 * errors_before / nullif(queries_before, 0) AS rate_before_pct,
    count(query_id) FILTER (offset_days BETWEEN 0 AND 6) AS queries_after,
    count(error_code) FILTER (offset_days BETWEEN 0 AND 6) AS errors_after,
    100 * errors_after / nullif(queries_after, 0) AS rate_after_pct
FROM (
    SELECT bcr_id, ebd_date, query_id, error_code, start_time::DATE - ebd_date AS offset_days
    FROM detection_queries JOIN {{enforcement_countdown}} USING (bcr_id) LEFT JOIN {{pattern_matches}} USING (bcr_id)
    WHERE match_pattern IS NOT NULL AND ebd_date <= DATE '2026-04-01'
)
GROUP BY bcr_id, ebd_date
