WITH sizes AS (
    SELECT
        warehouse_name, warehouse_size, rate,
        sum(total_elapsed_time) / (1000 * count(*)) AS avg_elapsed_sec,
        sum(rate * total_elapsed_time) / (3600000 * count(*)) AS credits_per_load
    FROM {{load_runs}}
    WHERE total_elapsed_time > 0 AND rate IS NOT NULL
    GROUP BY ALL
)
SELECT
    warehouse_name, warehouse_size, avg_elapsed_sec, credits_per_load,
    first_value(avg_elapsed_sec) OVER by_size / avg_elapsed_sec AS speedup_vs_smallest,
    lag(avg_elapsed_sec) OVER by_size / avg_elapsed_sec AS speedup_vs_previous,
    credits_per_load / first_value(credits_per_load) OVER by_size AS credit_ratio_vs_smallest,
    credits_per_load / lag(credits_per_load) OVER by_size AS credit_ratio_vs_previous,
    coalesce(credits_per_load > lag(credits_per_load) OVER by_size, false) AS diminishing,
    row_number() OVER (PARTITION BY warehouse_name ORDER BY credits_per_load, avg_elapsed_sec) = 1 AS recommended
FROM sizes
WINDOW by_size AS (PARTITION BY warehouse_name ORDER BY rate)
