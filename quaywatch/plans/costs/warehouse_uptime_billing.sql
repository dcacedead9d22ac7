WITH billed AS (
    SELECT warehouse_name, epoch_us(start_time) AS began, began + 1000 * total_elapsed_time AS ended, rate
    FROM query_history
    JOIN (VALUES ('X-Small', 1), ('Small', 2), ('Medium', 4), ('Large', 8), ('X-Large', 16), ('2X-Large', 32))
        rates (warehouse_size, rate) USING (warehouse_size)
    WHERE warehouse_name IS NOT NULL AND total_elapsed_time >= 0
),
swept AS (
    SELECT
        *,
        max(ended) OVER so_far AS busy_until,
        least(lead(began) OVER so_far, max(ended) OVER so_far + 60000000) AS billed_until,
        coalesce(began >= 60000000 + max(ended) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM billed
    WINDOW so_far AS (PARTITION BY warehouse_name ORDER BY began, rate)
)
SELECT
    warehouse_name,
    make_timestamp(min(began)) AS resumed_at,
    make_timestamp(max(billed_until)) AS suspended_at,
    count(*) AS statements,
    (max(billed_until) - min(began)) / 1000000 AS uptime_sec,
    sum(greatest(billed_until - busy_until, 0)) / 1000000 AS idle_sec,
    sum((billed_until - began) * rate) / 3600000000 AS credits,
    3 * credits AS cost_usd
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY warehouse_name ORDER BY began) AS period FROM swept)
GROUP BY warehouse_name, period
