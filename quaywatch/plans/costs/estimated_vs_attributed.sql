SELECT e.*, attributed_credits, attributed_credits / nullif(estimated_credits, 0) AS ratio
FROM (
    SELECT query_tag, warehouse_name, count(*) AS runs, avg(rate * total_elapsed_time) / 3600000 AS estimated_credits
    FROM {{load_runs}}
    WHERE start_time >= TIMESTAMP '2026-03-25 12:00:00'
    GROUP BY query_tag, warehouse_name
) e
LEFT JOIN (
    SELECT query_tag, warehouse_name, avg(credits_attributed_compute)::DOUBLE AS attributed_credits
    FROM (SELECT DISTINCT * FROM query_attribution)
    WHERE start_time >= TIMESTAMP '2026-03-25 12:00:00'
    GROUP BY query_tag, warehouse_name
) a ON a.query_tag = e.query_tag AND a.warehouse_name IS NOT DISTINCT FROM e.warehouse_name
