WITH pages AS (
    SELECT
        bundle_id,
        '(?is)<tr[^>]*>[\s\v\x85\pZ]*<td[^>]*>(.*?)</td>[\s\v\x85\pZ]*<td[^>]*>(.*?)</td>' AS table_row,
        regexp_extract_all(body, table_row, 1) AS lefts,
        regexp_extract_all(body, table_row, 2) AS rights
    FROM {{bundle_pages}}
),
cells AS (
    SELECT bundle_id, generate_subscripts(lefts, 1) AS place, unnest(lefts) AS cell, unnest(rights) AS score FROM pages
),
parsed AS (
    SELECT
        bundle_id, place,
        '(?:/en)?/release-notes/bcr-bundles/(\d{4}_\d{2}/bcr-\d+)' AS target,
        coalesce(
            regexp_extract_all(cell, 'href=["'']' || target || '["'']', 1)[1],
            regexp_extract_all(cell, '\[\]\(' || target || '\)', 1)[1]
        ) AS link,
        trim(coalesce(
            regexp_extract_all(cell, '<(?:strong|b)[^>]*>([^<]+)</(?:strong|b)>', 1)[1],
            regexp_extract_all(trim(cell, {{white_space}}), '^\*\*(.+?)\*\*$', 1)[1]
        ), {{white_space}}) AS bold,
        lower(trim(regexp_replace(score, '<[^>]+>', '', 'g'), {{white_space}})) AS stated
    FROM cells
)
SELECT
    bundle_id,
    (row_number() OVER (PARTITION BY bundle_id ORDER BY place))::INTEGER AS row_no,
    bundle_id || link[8:] AS bcr_id,
    coalesce((
        SELECT arg_max(above.bold, above.place) FROM parsed above
        WHERE above.bundle_id = parsed.bundle_id AND above.place < parsed.place AND above.link IS NULL
            AND above.bold NOT IN ('', 'Impact Score', 'Additional Notes', 'Notes', 'Comments')
    ), 'General') AS category,
    CASE stated WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' ELSE 'TBD' END AS impact,
    'https://docs.vendor.example/en/release-notes/bcr-bundles/' || link AS docs_url
FROM parsed
WHERE link IS NOT NULL
