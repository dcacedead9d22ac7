SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')[('0b' || bits[5 * place + 1:5 * place + 5])::INTEGER + 1] FOR place IN range(32)],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
