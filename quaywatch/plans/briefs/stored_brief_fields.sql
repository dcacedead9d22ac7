SELECT
    bcr_id,
    brief ->> 'PLAIN_ENGLISH' AS plain_english,
    brief ->> 'AFFECTED_IF' AS affected_if,
    brief ->> 'SAFE_IF' AS safe_if,
    brief ->> 'ACTION' AS recommended_action,
    coalesce(nullif(upper(brief ->> 'PRIORITY'), ''), 'TBD') AS priority,
    CASE WHEN upper(brief ->> 'DIAGNOSTIC') NOT IN ('', 'NONE') THEN brief ->> 'DIAGNOSTIC' END AS diagnostic
FROM (SELECT bcr_id, CASE WHEN json_valid(coe_brief) THEN coe_brief::JSON END AS brief FROM assessments)
WHERE json_type(brief) = 'OBJECT' AND len(json_keys(brief)) > 0
