SELECT DISTINCT *
FROM (
    SELECT
        event_id, event_kind, occurred_at, actor, subject,
        CASE
            WHEN event_kind IN ('edit', 'save_query') AND bcr_id IS NULL THEN 'unknown notice'
            WHEN event_kind = 'edit' AND edit IS NULL THEN 'edit is empty'
            WHEN event_kind = 'save_query' AND coalesce(trim(payload, {{white_space}}), '') = '' THEN 'query is blank'
            WHEN event_kind = 'add_unbundled' AND coalesce(trim(form.title, {{white_space}}), '') = ''
                THEN 'form has no title'
            WHEN event_kind = 'load_bundle'
                AND regexp_full_match(trim(subject, {{white_space}}), '\d{4}_\d{2}') IS NOT TRUE
                THEN 'bundle id is not shaped YYYY_NN'
        END AS reason
    FROM notice_events LEFT JOIN notice_registry ON subject = bcr_id
)
WHERE reason IS NOT NULL
