SELECT
    folder,
    CASE WHEN size_bytes < 104857600 THEN 'too_small' WHEN size_bytes <= 262144000 THEN 'in_range' ELSE 'too_large' END
        AS size_class,
    count(*) AS num_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY folder) AS file_share_pct
FROM {{current_files}}
GROUP BY folder, size_class
