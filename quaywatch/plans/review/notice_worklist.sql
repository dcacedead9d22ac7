SELECT
    bcr_id, bundle_id,
    (row_number() OVER in_order)::INTEGER AS list_no,
    nonprod_status, effective_impact, category_label,
    category_label IS DISTINCT FROM lag(category_label) OVER in_order AS starts_category,
    count(*) OVER bundle AS listed,
    count(*) FILTER (nonprod_status = 'Action Required') OVER bundle AS action_required,
    count(*) FILTER (nonprod_status = 'Not Started') OVER bundle AS not_started
FROM (SELECT *, coalesce(nullif(category, ''), 'Other') AS category_label FROM {{registry_view}})
WHERE unbundled IS NOT TRUE AND regexp_matches(title, '(?i)drops|rejects|renames|hides|rounds')
WINDOW
    bundle AS (PARTITION BY bundle_id),
    in_order AS (
        PARTITION BY bundle_id
        ORDER BY
            coalesce(list_position(
                ['Action Required', 'Not Started', 'In Review', 'Tested', 'Confirmed Safe', 'N/A'], nonprod_status
            ), 2),
            coalesce(list_position(['High', 'Medium', 'Low', 'TBD'], effective_impact), 3),
            impact_default NULLS LAST, category NULLS LAST, bcr_id
    )
