SELECT bcr_id, query_history.* FROM detection_queries JOIN query_history ON lower(query_text) LIKE lower(match_pattern)
