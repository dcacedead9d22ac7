SELECT
    run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, error_message))::INTEGER AS rank_no,
    error_message,
    left(error_message, 120) AS error_summary,
    count(*) AS occurrences
FROM {{benchmark_calls}}
WHERE NOT success AND error_message IS NOT NULL
GROUP BY run_id, error_message
QUALIFY rank_no <= 10
