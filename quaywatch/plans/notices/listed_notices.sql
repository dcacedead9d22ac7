SELECT
    bcr_id, bundle_id, false AS unbundled, category, 'BCR-' || regexp_extract(bcr_id, '\d+$') AS title,
    '' AS description, impact AS impact_default, dbd, ebd, ge, docs_url, TIMESTAMP '2026-04-01 12:00:00' AS fetched_at
FROM {{bundle_notice_rows}} JOIN {{bundle_lifecycle_dates}} USING (bundle_id)
QUALIFY row_no = min(row_no) OVER (PARTITION BY bcr_id)
