WITH spans AS (
    SELECT DISTINCT
        run_id, warehouse_name, concurrency_level, thread_id,
        epoch_us(try_cast(query_start AS TIMESTAMP)) AS began, epoch_us(try_cast(query_end AS TIMESTAMP)) AS ended,
        coalesce(began <= ended, false) AS usable,
        CASE WHEN NOT usable THEN [query_start, query_end] END AS as_written
    FROM benchmark_results
)
SELECT
    run_id, warehouse_name, concurrency_level,
    count(*) FILTER (usable) AS calls,
    (max(ended) FILTER (usable) - min(began) FILTER (usable)) / 1000000 AS measured_sec,
    calls / nullif(measured_sec, 0) AS calls_per_sec,
    sum(ended - began) FILTER (usable) / 1000000 / nullif(measured_sec, 0) AS avg_in_flight,
    max(in_flight) AS peak_in_flight,
    count(*) - calls AS unusable_calls
FROM (
    SELECT
        *,
        (
            SELECT count(*) FROM spans o
            WHERE s.usable AND o.run_id = s.run_id AND o.warehouse_name = s.warehouse_name
                AND o.concurrency_level = s.concurrency_level AND o.began <= s.began AND s.began < o.ended
        ) AS in_flight
    FROM spans s
)
GROUP BY run_id, warehouse_name, concurrency_level
