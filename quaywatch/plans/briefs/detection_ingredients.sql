-- The prompt holds the pieces in this order.
SELECT
    bcr_id, title, category, impact, ebd,
    len([section FOR section IN [before_text, after_text, what_to_do] IF section <> ''])::INTEGER AS section_count,
    len(codes)::INTEGER AS example_count,
    CASE
        WHEN len(codes) > 0 THEN 'examples'
        WHEN before_text <> '' THEN 'none'
        WHEN usable THEN 'description'
        WHEN polluted THEN 'reload_note'
        ELSE 'none'
    END AS extra_kind,
    [title, category, ebd, impact, before_text, after_text, what_to_do]
        || CASE extra_kind WHEN 'description' THEN [opening] WHEN 'reload_note' THEN ['reload'] ELSE codes END AS pieces
FROM {{prompt_material}}
