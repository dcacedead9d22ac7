SELECT query_tag, warehouse_name, count(*) AS query_count, avg(total_elapsed_time) AS avg_elapsed_ms
FROM query_history
WHERE query_tag LIKE 'IT_BENCH_%' AND start_time > TIMESTAMP '2026-04-01 08:00:00'
GROUP BY query_tag, warehouse_name
