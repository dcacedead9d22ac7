SELECT
    query_id,
    (row_number() OVER (ORDER BY credits_used_cloud_services DESC NULLS LAST, query_id))::INTEGER AS rank_no,
    warehouse_name, warehouse_size, query_tag, exec_sec, elapsed_sec, cs_credits
FROM {{load_runs}}
WHERE start_time >= TIMESTAMP '2026-04-01 11:00:00' AND start_time < TIMESTAMP '2026-04-01 12:00:00'
QUALIFY rank_no <= 20
