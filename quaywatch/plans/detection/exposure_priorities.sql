SELECT
    urgent.*, affected_count,
    (row_number() OVER (
        PARTITION BY bundle_id ORDER BY affected_count DESC NULLS LAST, effective_impact, bcr_id
    ))::INTEGER AS rank_no
FROM {{urgent_notices}} urgent LEFT JOIN {{run_detection}} USING (bcr_id)
