-- Inserted rows may get any unused assessment_id, so theirs is null here.
WITH edits AS (
    SELECT e.*, bcr_id, bundle_id, impact_default
    FROM notice_events e JOIN notice_registry ON subject = bcr_id
    WHERE event_kind = 'edit' AND edit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bcr_id ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT * FROM assessments WHERE bcr_id NOT IN (SELECT bcr_id FROM edits)
UNION ALL
SELECT
    e.bcr_id, assessment_id, CASE WHEN assessment_id IS NULL THEN e.bundle_id ELSE a.bundle_id END,
    edit.nonprod_status, edit.prod_status, nullif(edit.effective_impact, impact_default), edit.owner_name, edit.notes,
    edit.sign_off_date, edit.case_id, edit.risk_accepted IS TRUE, coe_brief, actor, occurred_at
FROM edits e LEFT JOIN assessments a ON a.bcr_id = e.bcr_id
