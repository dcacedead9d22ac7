SELECT 'notice_registry' AS table_name, count(*) AS row_count FROM notice_registry
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'detection_queries', count(*) FROM detection_queries
UNION ALL SELECT unnest(['detection_results', 'regression_snapshots', 'settings']), 0
