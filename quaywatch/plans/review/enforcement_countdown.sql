WITH texts AS (SELECT bcr_id, trim(regexp_replace(ebd, '[\s\v\x85\pZ]+', ' ', 'g')) AS written FROM notice_registry)
SELECT
    bcr_id,
    CASE
        WHEN regexp_full_match(written, '[A-Za-z]+ \d\d?,? \d{4}|(\d\d?/){1,2}\d{4}|\d{4}-\d\d?-\d\d?')
            AND NOT contains(written, '0000')
        THEN try(try_strptime(
            written, ['%B %d, %Y', '%b %d, %Y', '%B %d %Y', '%b %d %Y', '%m/%Y', '%m/%d/%Y', '%Y-%m-%d']
        ))::DATE
    END AS ebd_date,
    (ebd_date - DATE '2026-04-01')::INTEGER AS days_to_ebd,
    CASE
        WHEN days_to_ebd >= 60 THEN 'later'
        WHEN days_to_ebd >= 30 THEN 'soon'
        WHEN days_to_ebd >= 0 THEN 'urgent'
        WHEN days_to_ebd < 0 THEN 'enforced'
    END AS ebd_band
FROM texts
