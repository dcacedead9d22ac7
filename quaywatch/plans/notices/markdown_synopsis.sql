WITH pages AS (
    SELECT *, regexp_split_to_array(body, '[\n\v\f\r\x85\x{2028}\x{2029}]') AS raw_lines
    FROM {{resolve_pages}}
    WHERE is_markdown AND body <> ''
),
page_lines AS (
    SELECT base_url, place, trim(regexp_replace(raw_line, '<[^>]+>', '', 'g'), {{white_space}}) AS line
    FROM (SELECT base_url, generate_subscripts(raw_lines, 1) AS place, unnest(raw_lines) AS raw_line FROM pages)
),
kept AS (
    SELECT * FROM page_lines
    WHERE length(line) >= 3 AND NOT regexp_matches(
        line,
        '(?i)^(#|This behavior change is in|For the current status|For more information|See also|Ref:[\s\pZ]*\p{Nd})'
    )
    QUALIFY sum(length(line)) OVER (PARTITION BY base_url ORDER BY place) - length(line) <= 1500
)
SELECT
    base_url,
    left(trim(
        regexp_replace(regexp_extract(body, '(?m)^#[\s\v\x85\pZ]+(.+)$', 1), '\*{1,2}([^*]+)\*{1,2}', '\1', 'g'),
        {{white_space}}
    ), 500) AS title,
    coalesce(synopsis, '') AS synopsis
FROM pages
LEFT JOIN (SELECT base_url, left(string_agg(line, chr(10) ORDER BY place), 2000) AS synopsis FROM kept GROUP BY 1)
    USING (base_url)
