WITH findings AS (
    SELECT
        bundle_id, bundle_status,
        CASE
            WHEN bundle_id NOT IN (SELECT bundle_id FROM {{bundle_pages}}) THEN 'ERROR'
            WHEN count(bcr_id) = 0 THEN 'WARN'
            ELSE 'OK'
        END AS outcome,
        count(bcr_id) AS parsed_rows,
        count(DISTINCT bcr_id) FILTER (bcr_id NOT IN (SELECT bcr_id FROM notice_registry)) AS new_notices
    FROM {{active_bundle_status}} LEFT JOIN {{bundle_notice_rows}} USING (bundle_id)
    GROUP BY bundle_id, bundle_status
)
SELECT
    *,
    bundle_id || ' (' || bundle_status || '): ' || outcome || ' - ' || CASE outcome
        WHEN 'ERROR' THEN 'the bundle''s page has not landed or is empty'
        WHEN 'WARN' THEN 'the page lists no notices; parse_diagnostics shows what it holds'
        ELSE new_notices || ' of ' || parsed_rows || ' listed notices are new'
    END AS message
FROM findings
