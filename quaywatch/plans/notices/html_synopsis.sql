WITH steps AS (
    SELECT
        base_url, body,
        coalesce(
            regexp_extract_all(body, '(?is)<main[^>]*>(.*?)</main>', 1)[1],
            regexp_extract_all(body, '(?is)<article[^>]*>(.*?)</article>', 1)[1],
            body
        ) AS main_part,
        regexp_replace(main_part, '(?is)<script[^>]*>.*?</script>', '', 'g') AS unscripted,
        regexp_replace(unscripted, '(?is)<style[^>]*>.*?</style>', '', 'g') AS unstyled,
        regexp_replace(regexp_replace(unstyled, '<[^>]+>', ' ', 'g'), '\{[^}]*\}', ' ', 'g') AS prose
    FROM {{resolve_pages}}
    WHERE NOT is_markdown AND body <> ''
)
SELECT
    base_url,
    left(trim(
        regexp_replace(regexp_extract(body, '(?is)<h1[^>]*>(.*?)</h1>', 1), '<[^>]+>', '', 'g'), {{white_space}}
    ), 500) AS title,
    left(trim(regexp_replace(prose, '[\s\v\x85\pZ]+', ' ', 'g')), 2000) AS synopsis
FROM steps
