WITH pages AS (
    SELECT
        bundle_id,
        regexp_replace(regexp_replace(body, '<[^>]+>', ' ', 'g'), '[\s\v\x85\pZ]+', ' ', 'g') AS prose,
        '(?i)planned to change in ([A-Za-z]+ [\d,-]+ \d{4}|[A-Za-z]+ \d{4})[^.]{0,60}?to[^.]{0,30}?' AS planned
    FROM {{bundle_pages}}
)
SELECT
    bundle_id,
    trim(regexp_extract(prose, '(?i)Introduced in the [^(]+\(([^)]+)\)', 1)) AS dbd,
    trim(coalesce(
        nullif(regexp_extract(prose, '(?i)Status changed in the [^(]+\(([^)]+)\)', 1), ''),
        regexp_extract(prose, planned || 'Enabled by Default', 1)
    )) AS ebd,
    trim(regexp_extract(prose, planned || 'Generally Enabled', 1)) AS ge
FROM pages
