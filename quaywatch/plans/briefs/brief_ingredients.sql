SELECT
    bcr_id, title, category, impact, ebd,
    CASE
        WHEN before_text <> '' OR after_text <> '' THEN concat_ws(
            chr(10) || chr(10),
            'Before the change: ' || before_text,
            'After the change: ' || after_text,
            'What you need to do: ' || what_to_do
        )
        WHEN usable THEN opening
        ELSE title
    END AS context,
    coalesce(array_to_string(codes[:4], chr(10)), '') AS examples
FROM {{prompt_material}}
