SELECT
    c.file_path, c.folder, c.size_bytes,
    CASE
        WHEN bool_or(e.size_bytes = c.size_bytes AND e.modified_at = c.modified_at) THEN 'loaded'
        WHEN count(e.file_path) > 0 THEN 'changed'
        ELSE 'new'
    END AS load_state,
    load_state <> 'loaded' AS needs_load
FROM {{current_files}} c LEFT JOIN staged_files e ON e.file_path = c.file_path AND e.listed_at < c.listed_at
GROUP BY c.file_path, c.folder, c.size_bytes
