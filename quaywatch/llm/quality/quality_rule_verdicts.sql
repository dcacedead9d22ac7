WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT
        doc_id, place,
        word = lag(word) OVER in_text AS stutters,
        CASE WHEN place + 7 <= n THEN list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) END AS eight
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT doc_id, stutters, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS is_covered
    FROM (SELECT *, count(eight) OVER (PARTITION BY doc_id, eight) > 1 AS repeats FROM placed)
),
repetition AS (
    SELECT doc_id, count(*) FILTER (is_covered) AS repeated, count(*) FILTER (stutters) AS n_stutters
    FROM covered
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 25 * n_words
        AND 100 * len(regexp_extract_all(body, '\p{Lu}{3,}')) <= 40 * n_words
        AND 100 * n_stutters <= 40 * n_words
        AND 100 * n_dup_lines <= 15 * n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM split
LEFT JOIN repetition USING (doc_id)
