SELECT
    bcr_id, window_days,
    regexp_replace(detection_sql, look_back, 'DATEADD(''day'', -' || window_days || ',', 'g') AS run_sql,
    len(regexp_extract_all(detection_sql, look_back))::INTEGER AS rewritten
FROM (
    SELECT
        *,
        unnest([1, 7, 30]) AS window_days,
        replace('(?i)DATEADD \( [''"]?day[''"]? , -\d+ ,', ' ', '[\s\v\x85\pZ]*') AS look_back
    FROM detection_queries
    WHERE trim(detection_sql, {{white_space}}) <> ''
)
