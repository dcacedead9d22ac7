WITH sums AS (
    SELECT
        query_tag, warehouse_name, count(*) AS runs, count(credits_attributed_compute) AS charged,
        sum(credits_attributed_compute) AS total, (total * 1000000000)::HUGEINT AS billionths
    FROM (SELECT DISTINCT * FROM query_attribution)
    WHERE query_tag LIKE 'LOAD_TEST_%' AND start_time >= TIMESTAMP '2026-03-25 12:00:00'
    GROUP BY query_tag, warehouse_name
)
SELECT
    query_tag, warehouse_name,
    list_position(['XSMALL', 'SMALL', 'MEDIUM', 'LARGE'], split_part(query_tag, '_', 3)) AS size_rank,
    runs,
    round(total, 6)::DOUBLE AS total_credits,
    ((billionths + 500 * charged * sign(billionths)) // (1000 * charged)) / 1000000 AS avg_credits_per_load,
    ((3 * billionths + 50000 * charged * sign(billionths)) // (100000 * charged)) / 10000 AS avg_cost_usd
FROM sums
