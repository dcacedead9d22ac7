SELECT
    bundle_id, bundle_status,
    count(*) AS notice_count,
    count(*) FILTER (impact_default = 'High') AS high,
    count(*) FILTER (impact_default = 'Medium') AS medium,
    count(*) FILTER (impact_default = 'Low') AS low,
    count(*) FILTER (description <> '') AS with_description
FROM notice_registry
WHERE unbundled IS NOT TRUE
GROUP BY bundle_id, bundle_status
