SELECT
    warehouse_name,
    count(*) AS runs,
    pow(2, -regr_slope(y, x)) AS speedup_per_doubling,
    pow(2, regr_intercept(y, x)) AS predicted_xsmall_sec,
    pow(2, regr_intercept(y, x) + 4 * regr_slope(y, x)) AS predicted_xlarge_sec
FROM (
    SELECT warehouse_name, size_rank - 1 AS x, log2(total_elapsed_time / 1000) AS y
    FROM {{load_runs}}
    WHERE error_code IS NULL AND total_elapsed_time > 0 AND rate IS NOT NULL
)
GROUP BY warehouse_name
HAVING count(DISTINCT x) >= 2
