SELECT bundle_id, count(*) AS notice_count
FROM notice_registry
WHERE bundle_id NOT IN (SELECT bundle_id FROM {{active_bundle_status}})
GROUP BY bundle_id
HAVING bool_or(unbundled IS NOT TRUE)
