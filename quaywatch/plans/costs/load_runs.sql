SELECT
    *,
    list_position(['X-Small', 'Small', 'Medium', 'Large'], warehouse_size) AS size_rank,
    CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4 WHEN 'Large' THEN 8 END AS rate,
    round(execution_time * 0.001, 2)::DOUBLE AS exec_sec,
    round(total_elapsed_time * 0.001, 2)::DOUBLE AS elapsed_sec,
    round(credits_used_cloud_services, 6)::DOUBLE AS cs_credits
FROM query_history
WHERE query_type = 'COPY' AND query_tag LIKE 'LOAD_TEST_%'
