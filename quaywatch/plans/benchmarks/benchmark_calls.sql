SELECT * REPLACE (coalesce(lower(success) IN ('true', '1', 'yes'), false) AS success) FROM benchmark_results
