SELECT
    folder, warehouse_size, threads, num_files,
    least(num_files, threads)::INTEGER AS busy_threads,
    threads - busy_threads AS idle_threads,
    busy_threads / threads AS utilisation
FROM {{stage_file_stats}} folders, {{load_threads}} sizes
