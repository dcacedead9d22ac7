WITH listed AS (
    SELECT n.*, bundle_status FROM {{listed_notices}} n JOIN {{active_bundle_status}} USING (bundle_id)
),
added AS (SELECT * FROM listed WHERE bcr_id NOT IN (SELECT bcr_id FROM notice_registry)),
complete AS (SELECT DISTINCT bundle_id, bundle_status FROM listed WHERE bundle_id NOT IN (SELECT bundle_id FROM added)),
merged AS (
    SELECT r.* REPLACE (coalesce(c.bundle_status, r.bundle_status) AS bundle_status)
    FROM notice_registry r LEFT JOIN complete c ON c.bundle_id = r.bundle_id AND r.unbundled IS NOT TRUE
    UNION ALL BY NAME
    SELECT * FROM added
)
SELECT merged.* REPLACE (
    coalesce(nullif(page_title, ''), title) AS title, coalesce(nullif(synopsis, ''), description) AS description
)
FROM merged
LEFT JOIN {{page_texts}}
    ON base_url = regexp_replace(docs_url, '(\.md)?/*$', '') AND docs_url <> '' AND unbundled IS NOT TRUE
    AND (coalesce(description, '') = '' OR starts_with(title, 'BCR-'))
