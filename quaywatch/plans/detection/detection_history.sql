SELECT
    event_id, subject AS bcr_id,
    (row_number() OVER (PARTITION BY subject ORDER BY occurred_at DESC, event_id DESC))::INTEGER AS run_no,
    occurred_at AS run_at, actor AS run_by,
    coalesce(detection.affected_count, 0) AS affected_count,
    CASE WHEN detection.affected_count > 0 THEN 'affected' ELSE 'unaffected' END AS verdict,
    nullif(trim(detection.note, {{white_space}}), '') AS notes,
    payload AS detection_sql
FROM (SELECT DISTINCT * FROM notice_events WHERE event_kind = 'save_result' AND subject IS NOT NULL)
QUALIFY run_no <= 20
