SELECT
    bundle_id, bundle_status,
    count(*) AS notice_count,
    count(*) FILTER (impact_default = 'High') AS high,
    count(*) FILTER (impact_default = 'Medium') AS medium,
    count(*) FILTER (impact_default = 'Low') AS low,
    count(*) FILTER (synopsis <> '') AS with_description
FROM {{listed_notices}}
JOIN {{active_bundle_status}} USING (bundle_id)
LEFT JOIN {{page_texts}} ON base_url = docs_url
GROUP BY bundle_id, bundle_status
