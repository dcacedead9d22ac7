WITH days AS (
    SELECT start_time::DATE AS snapshot_date, (2000000 * count(error_code) + count(*)) // (2 * count(*)) AS rate
    FROM query_history
    WHERE start_time < TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY snapshot_date
),
sums AS (
    SELECT *, sum(rate) OVER earlier AS total, nullif(count(*) OVER earlier, 0) AS n
    FROM days
    WINDOW earlier AS (ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    'ACCOUNT_WIDE' AS bundle_id,
    snapshot_date,
    rate / 10000 AS error_rate,
    ((200 * total + n) // (2 * n)) / 1000000 AS baseline_error_rate,
    sign(rate * n - total) * ((200 * abs(rate * n - total) + n) // (2 * n)) / 1000000 AS delta_vs_baseline
FROM sums
