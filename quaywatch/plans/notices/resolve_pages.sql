WITH attempts AS (
    SELECT *, regexp_replace(url, '(\.md)?/*$', '') AS base_url, regexp_matches(url, '\.md/*$') AS is_markdown
    FROM landed_pages
)
SELECT base_url, fetch_id, coalesce(is_markdown, true) AS is_markdown, coalesce(body, '') AS body
FROM (SELECT DISTINCT base_url FROM attempts)
LEFT JOIN (
    SELECT * FROM attempts
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY is_markdown DESC, fetched_at DESC, fetch_id DESC) = 1
) USING (base_url)
