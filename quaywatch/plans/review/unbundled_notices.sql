SELECT
    bcr_id,
    coalesce(nullif(title, ''), bcr_id) AS label,
    coalesce(nullif(category, ''), chr(8212)) AS category,
    coalesce(nullif(ge, ''), chr(8212)) AS ge,
    coalesce(nullif(nonprod_status, ''), 'Not Started') AS nonprod_status
FROM notice_registry LEFT JOIN assessments USING (bcr_id)
WHERE unbundled
