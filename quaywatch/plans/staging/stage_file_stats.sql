SELECT
    folder,
    count(*) AS num_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    ((20 * sum(size_bytes) + count(*) * 1048576) // (2 * count(*) * 1048576)) / 10 AS avg_file_size_mb,
    ((200 * sum(size_bytes) + 1073741824) // 2147483648) / 100 AS total_compressed_gb
FROM {{current_files}}
GROUP BY folder
