SELECT
    bcr_id,
    coalesce(nullif(page_title, ''), title) AS title,
    coalesce(nullif(synopsis, ''), description) AS description,
    CASE WHEN base_url IS NOT NULL THEN 'updated' WHEN is_candidate THEN 'skipped' ELSE 'not_selected' END AS outcome
FROM (
    SELECT
        *,
        docs_url <> '' AND unbundled IS NOT TRUE AND (coalesce(description, '') = '' OR starts_with(title, 'BCR-'))
            AS is_candidate
    FROM notice_registry
)
LEFT JOIN {{page_texts}} ON is_candidate AND base_url = regexp_replace(docs_url, '(\.md)?/*$', '')
