SELECT (row_number() OVER (ORDER BY total_cs_credits DESC, query_type NULLS LAST))::INTEGER AS rank_no, *
FROM (
    SELECT query_type, count(*) AS num_queries, round(sum(credits_used_cloud_services), 4)::DOUBLE AS total_cs_credits
    FROM query_history
    WHERE start_time >= TIMESTAMP '2026-04-01 11:00:00' AND start_time < TIMESTAMP '2026-04-01 12:00:00'
        AND credits_used_cloud_services > 0
    GROUP BY query_type
)
QUALIFY rank_no <= 10
