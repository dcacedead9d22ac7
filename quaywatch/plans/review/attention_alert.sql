SELECT CASE WHEN urgent > 0 THEN 'urgent' WHEN action_required > 0 THEN 'action_required' ELSE 'none' END AS alert, *
FROM (
    SELECT
        count(*) AS urgent,
        count(*) FILTER (effective_impact = 'High') AS high,
        count(*) FILTER (effective_impact = 'Medium') AS medium
    FROM {{urgent_notices}}
) notices, (
    SELECT
        min(days_to_ebd) FILTER (days_to_ebd BETWEEN 0 AND 30) AS nearest_days,
        coalesce(sum(action_required), 0)::BIGINT AS action_required
    FROM {{bundle_status_board}}
) board
