SELECT base_url, title AS page_title, synopsis
FROM (SELECT * FROM {{markdown_synopsis}} UNION ALL SELECT * FROM {{html_synopsis}})
WHERE title <> '' OR synopsis <> ''
