SELECT
    bundle_id, is_markdown,
    len(regexp_extract_all(body, '/bcr-\p{Nd}+'))::INTEGER AS link_count,
    CASE WHEN place = 0 THEN left(body, 400) ELSE body[greatest(place - 200, 1):place + 199] END AS snippet
FROM (SELECT *, strpos(body, '/bcr-') AS place FROM {{bundle_pages}})
WHERE bundle_id NOT IN (SELECT bundle_id FROM {{bundle_notice_rows}})
