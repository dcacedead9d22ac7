SELECT
    n.*,
    coalesce(impact_override, impact_default) AS effective_impact,
    coalesce(nonprod_status, 'Not Started') AS nonprod_status,
    coalesce(prod_status, 'Not Started') AS prod_status,
    owner_name, notes, sign_off_date, case_id,
    risk_accepted IS TRUE AS risk_accepted,
    impact_override, last_updated_by, last_updated_at
FROM notice_registry n LEFT JOIN assessments USING (bcr_id)
