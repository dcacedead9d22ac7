-- Word boundaries are ASCII-only here, so the text is read word by word instead: a mention is a whole run of words.
WITH guidance AS (
    SELECT
        bcr_id,
        regexp_replace(description, '<[^>]+>', '', 'g') AS prose,
        trim(regexp_extract(prose, '(?is)What you need to do[:\s\v\x85\pZ]+(.*)', 1), {{white_space}}) || ' ' || trim(
            regexp_extract(prose, '(?is)After the change[:\s\v\x85\pZ]+(.*?)(What you need to do|What to do|$)', 1),
            {{white_space}}
        ) AS advice
    FROM notice_registry
),
marked AS (
    SELECT
        bcr_id,
        regexp_extract_all(
            regexp_replace(advice, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}]+', chr(1) || '\0' || chr(2), 'g'),
            replace(
                '(?i)\x01(TO_CHAR|TO_DATE|TO_TIMESTAMP|JOIN [^\x02]+ USING|COPY_HISTORY|METERING_HISTORY|ALERT_HISTORY'
                    || '|SHOW [^\x02]+|GRANT [^\x02]+)\x02',
                ' ', '\x02[\s\v\x85\pZ]+\x01'
            ),
            1
        ) AS hits
    FROM guidance
)
SELECT bcr_id, (row_number() OVER (PARTITION BY bcr_id ORDER BY min(place)))::INTEGER AS mention_no, mention
FROM (
    SELECT bcr_id, generate_subscripts(hits, 1) AS place, regexp_replace(unnest(hits), '[\x01\x02]', '', 'g') AS mention
    FROM marked
)
GROUP BY bcr_id, mention
QUALIFY mention_no <= 5
