SELECT
    folder, warehouse_size, max_file_mb, threads, total_bytes,
    total_bytes / 1048576 / threads AS mb_per_thread,
    ceil(mb_per_thread / max_file_mb)::BIGINT AS files_per_thread,
    files_per_thread * threads AS total_files
FROM {{stage_file_stats}} folders, {{load_threads}} sizes, (VALUES (16), (1024)) AS caps (max_file_mb)
