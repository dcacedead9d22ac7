WITH requested AS {{requested_bundles}},
listed AS (SELECT * FROM {{listed_notices}} JOIN requested USING (bundle_id)),
added AS (SELECT * FROM listed WHERE bcr_id NOT IN (SELECT bcr_id FROM notice_registry)),
complete AS (SELECT bundle_id FROM listed EXCEPT SELECT bundle_id FROM added)
SELECT r.* REPLACE (
    CASE WHEN r.bundle_id IN (FROM complete) AND unbundled IS NOT TRUE THEN q.bundle_status ELSE r.bundle_status END
        AS bundle_status
)
FROM notice_registry r JOIN requested q ON q.bundle_id = r.bundle_id
UNION ALL BY NAME
SELECT added.* REPLACE (coalesce(nullif(page_title, ''), title) AS title, coalesce(synopsis, '') AS description)
FROM added LEFT JOIN {{page_texts}} ON base_url = docs_url
