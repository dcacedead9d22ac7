WITH replies AS (
    SELECT DISTINCT
        event_id, subject AS bcr_id,
        regexp_split_to_array(
            regexp_replace(
                regexp_replace(trim(payload, {{white_space}}), '(?m)^```[a-zA-Z]*[\s\v\x85\pZ]*', '', 'g'),
                '```[\s\v\x85\pZ]*$', ''
            ),
            '[\n\v\f\r\x85\x{2028}\x{2029}]'
        ) AS reply_lines
    FROM notice_events
    WHERE event_kind = 'brief_reply'
),
fields AS (
    SELECT
        event_id, bcr_id, place,
        upper(trim(split_part(line, ':', 1), {{white_space}})) AS field_name,
        trim(line[strpos(line, ':') + 1:], {{white_space}}) AS field_value
    FROM (SELECT *, unnest(reply_lines) AS line, generate_subscripts(reply_lines, 1) AS place FROM replies)
    WHERE contains(line, ':')
)
SELECT event_id, field_name, bcr_id, arg_max(field_value, place) AS field_value FROM fields GROUP BY ALL
