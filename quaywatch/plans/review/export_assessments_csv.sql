SELECT
    bcr_id, bundle_id, category, title, effective_impact, nonprod_status, prod_status, owner_name, notes,
    sign_off_date, case_id, risk_accepted
FROM {{registry_view}}
