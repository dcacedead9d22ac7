SELECT
    *,
    coalesce(error_rate_pct > avg(error_rate_pct) OVER () + 2 * stddev_samp(error_rate_pct) OVER () + 1e-12, false)
        AS is_anomaly,
    error_rate_pct > 2 AS over_threshold
FROM (
    SELECT
        start_time::DATE AS query_date,
        count(*) AS total,
        count(error_code) AS errors,
        ((20000 * errors + total) // (2 * total)) / 100 AS error_rate_pct
    FROM query_history
    WHERE start_time >= TIMESTAMP '2026-03-02 00:00:00'
    GROUP BY query_date
)
