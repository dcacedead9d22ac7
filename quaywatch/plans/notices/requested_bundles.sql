SELECT bundle_id, payload AS bundle_status
FROM (SELECT *, trim(subject, {{white_space}}) AS bundle_id FROM notice_events WHERE event_kind = 'load_bundle')
WHERE regexp_full_match(bundle_id, '\d{4}_\d{2}')
QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY occurred_at DESC, event_id DESC) = 1
