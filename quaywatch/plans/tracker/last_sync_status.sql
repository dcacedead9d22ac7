SELECT
    step_no::INTEGER AS step_no,
    CASE WHEN step_no IN (2, 3) THEN loaded ELSE 0 END AS notice_count,
    CASE WHEN step_no > 1 AND loaded > 0 THEN TIMESTAMP '2026-04-01 12:00:00' END AS last_refresh,
    coalesce(strftime(last_refresh, '%b %d %H:%M UTC'), 'Never') AS last_sync_label
FROM range(1, 5) steps (step_no), (SELECT coalesce(sum(notice_count), 0) AS loaded FROM {{first_registry_load}})
