WITH sums AS (
    SELECT *, sum(rate) OVER earlier AS total, nullif(count(*) OVER earlier, 0) AS n
    FROM (SELECT *, round(error_rate * 10000)::BIGINT AS rate FROM {{nightly_error_snapshots}})
    JOIN (SELECT DISTINCT created_at AS run_at FROM {{nightly_error_snapshots}}) ON created_at <= run_at
    WINDOW earlier AS (PARTITION BY run_at ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    bundle_id, snapshot_date, total_queries, error_count, error_rate,
    ((200 * total + n) // (2 * n)) / 1000000 AS baseline_error_rate,
    sign(rate * n - total) * ((200 * abs(rate * n - total) + n) // (2 * n)) / 1000000 AS delta_vs_baseline,
    created_at
FROM sums
WHERE created_at = run_at
