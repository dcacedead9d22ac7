SELECT
    bcr_id,
    left(trim(
        regexp_extract(prose, '(?is)Before the change[:\s\v\x85\pZ]+(.*?)(After the change|What you need|$)', 1),
        {{white_space}}
    ), 800) AS before_text,
    left(trim(
        regexp_extract(prose, '(?is)After the change[:\s\v\x85\pZ]+(.*?)(What you need to do|What to do|$)', 1),
        {{white_space}}
    ), 900) AS after_text,
    left(trim(regexp_extract(prose, '(?is)What you need to do[:\s\v\x85\pZ]+(.*)', 1), {{white_space}}), 1000)
        AS what_to_do
FROM (SELECT bcr_id, regexp_replace(coalesce(description, ''), '<[^>]+>', '', 'g') AS prose FROM notice_registry)
