WITH forms AS (
    SELECT *, trim(form.title, {{white_space}}) AS bare_title, trim(form.case_id, {{white_space}}) AS bare_case
    FROM notice_events
    WHERE event_kind = 'add_unbundled'
)
SELECT * FROM notice_registry
UNION ALL BY NAME
SELECT
    'unbundled/' || coalesce(nullif(bare_case, ''), lower(replace(left(bare_title, 30), ' ', '_'))) AS bcr_id,
    'unbundled' AS bundle_id, true AS unbundled, 'Unbundled' AS bundle_status,
    form.category, form.title, form.notes AS description, form.impact AS impact_default, form.ge,
    nullif(form.docs_url, '') AS docs_url, occurred_at AS fetched_at
FROM forms
WHERE bare_title <> '' AND bcr_id NOT IN (SELECT r.bcr_id FROM notice_registry r)
QUALIFY row_number() OVER (PARTITION BY bcr_id ORDER BY occurred_at, event_id) = 1
