SELECT
    usage_date,
    coalesce(services, 0)::DECIMAL(30, 10) AS cs_credits,
    coalesce(compute, 0)::DECIMAL(30, 10) AS compute_credits,
    greatest(cs_credits - 0.1 * compute_credits, 0)::DECIMAL(30, 10) AS billable_credits
FROM (SELECT start_time::DATE AS usage_date, sum(credits_used_cloud_services) AS services FROM query_history GROUP BY 1)
FULL JOIN (
    SELECT start_time::DATE AS usage_date, sum(credits_attributed_compute) AS compute
    FROM (SELECT DISTINCT * FROM query_attribution)
    GROUP BY 1
) USING (usage_date)
