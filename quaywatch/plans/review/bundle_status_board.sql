WITH notices AS (
    SELECT
        * REPLACE (
            trim(dbd, {{white_space}}) AS dbd, trim(ebd, {{white_space}}) AS ebd, trim(ge, {{white_space}}) AS ge
        ),
        row_number() OVER (ORDER BY impact_default NULLS LAST, category NULLS LAST, bcr_id) AS place
    FROM {{registry_view}} JOIN {{enforcement_countdown}} USING (bcr_id)
    WHERE unbundled IS NOT TRUE
)
SELECT
    b.bundle_id, b.bundle_status,
    first(n.dbd ORDER BY place) FILTER (n.dbd <> '') AS dbd,
    first(n.ebd ORDER BY place) FILTER (n.ebd <> '') AS ebd,
    first(n.ge ORDER BY place) FILTER (n.ge <> '') AS ge,
    first(n.days_to_ebd ORDER BY place) FILTER (n.ebd <> '') AS days_to_ebd,
    first(n.ebd_band ORDER BY place) FILTER (n.ebd <> '') AS ebd_band,
    count(bcr_id) AS total,
    count(*) FILTER (effective_impact = 'High') AS high,
    count(*) FILTER (nonprod_status = 'Action Required') AS action_required,
    count(*) FILTER (nonprod_status = 'Confirmed Safe') AS confirmed_safe,
    count(*) FILTER (nonprod_status NOT IN ('Not Started', '')) AS assessed,
    coalesce(100 * assessed // nullif(total, 0), 0)::INTEGER AS progress_pct
FROM {{active_bundle_status}} b LEFT JOIN notices n ON n.bundle_id = b.bundle_id
GROUP BY b.bundle_id, b.bundle_status
