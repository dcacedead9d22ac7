SELECT
    bcr_id,
    coalesce(nullif(title, ''), bcr_id) AS title,
    coalesce(category, '') AS category,
    coalesce(nullif(effective_impact, ''), 'TBD') AS impact,
    coalesce(nullif(ebd, ''), 'TBD') AS ebd,
    left(description, 1200) AS opening, before_text, after_text, what_to_do, polluted, usable,
    coalesce(codes, []) AS codes
FROM {{registry_view}}
JOIN {{notice_sections}} USING (bcr_id)
JOIN {{description_quality}} USING (bcr_id)
LEFT JOIN (SELECT bcr_id, list(code ORDER BY example_no) AS codes FROM {{notice_code_examples}} GROUP BY bcr_id)
    USING (bcr_id)
