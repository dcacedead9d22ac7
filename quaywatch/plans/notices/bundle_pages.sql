SELECT *
FROM (
    SELECT
        regexp_extract(base_url, '(?s)^https://docs\.vendor\.example/en/release-notes/bcr-bundles/(.+)_bundle$', 1)
            AS bundle_id,
        is_markdown, body
    FROM {{resolve_pages}}
)
WHERE bundle_id <> '' AND body <> ''
