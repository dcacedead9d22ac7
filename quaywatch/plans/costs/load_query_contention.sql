WITH marked AS (
    SELECT
        *,
        CASE WHEN query_type = 'SELECT' THEN EXISTS (
            SELECT 1 FROM query_history l
            WHERE l.query_type = 'COPY' AND l.warehouse_name = q.warehouse_name AND l.start_time <= q.start_time
                AND epoch_us(q.start_time) < epoch_us(l.start_time) + 1000 * l.total_elapsed_time
        ) END AS during
    FROM query_history q
    WHERE warehouse_name IS NOT NULL
)
SELECT
    warehouse_name,
    count(*) FILTER (query_type = 'COPY') AS loads,
    count(during) > 0 AS mixed,
    count(*) FILTER (during) AS queries_during,
    count(*) FILTER (during AND queued_overload_time > 0) AS queued_during,
    avg(queued_overload_time) FILTER (during) AS avg_queued_ms_during,
    count(*) FILTER (NOT during) AS queries_outside,
    count(*) FILTER (NOT during AND queued_overload_time > 0) AS queued_outside,
    avg(queued_overload_time) FILTER (NOT during) AS avg_queued_ms_outside
FROM marked
GROUP BY warehouse_name
HAVING loads > 0
