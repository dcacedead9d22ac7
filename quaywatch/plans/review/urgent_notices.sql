SELECT bcr_id, bundle_id, effective_impact, days_to_ebd
FROM {{registry_view}} JOIN {{bundle_status_board}} USING (bundle_id)
WHERE unbundled IS NOT TRUE AND effective_impact IN ('High', 'Medium') AND nonprod_status IN ('Not Started', '')
    AND days_to_ebd BETWEEN 0 AND 30
