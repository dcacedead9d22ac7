SELECT *, 5 * count(*) AS copies FROM customer GROUP BY ALL
