WITH lists AS (
    SELECT occurred_at, event_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS entries
    FROM notice_events
    WHERE event_kind = 'bundle_list'
),
entries AS (SELECT occurred_at, event_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
SELECT
    bundle_id,
    coalesce((entry -> '$.isDefault')::VARCHAR = 'true', false) AS is_default,
    coalesce((entry -> '$.isEnabled')::VARCHAR = 'true', false) AS is_enabled,
    CASE
        WHEN is_default AND is_enabled THEN 'Enabled by Default'
        WHEN is_enabled THEN 'Enabled'
        WHEN is_default THEN 'Draft'
        ELSE 'Disabled by Default'
    END AS bundle_status
FROM (SELECT *, trim(entry ->> '$.name', {{white_space}}) AS bundle_id FROM entries)
WHERE bundle_id <> ''
QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY occurred_at DESC, event_id DESC, place DESC) = 1
