SELECT
    query_id,
    (row_number() OVER (ORDER BY start_time DESC, query_id))::INTEGER AS rank_no,
    warehouse_name, warehouse_size, query_tag, rows_inserted, start_time, exec_sec, elapsed_sec, cs_credits
FROM {{load_runs}}
WHERE start_time >= TIMESTAMP '2026-03-02 12:00:00'
QUALIFY rank_no <= 20
