SELECT
    query_id, warehouse_name, query_tag, warehouse_size, size_rank, start_time, rows_inserted, elapsed_sec, exec_sec,
    round(compilation_time * 0.001, 2)::DOUBLE AS compile_sec,
    round(queued_overload_time * 0.001, 2)::DOUBLE AS queued_sec,
    round(list_external_file_time * 0.001, 2)::DOUBLE AS list_files_sec
FROM {{load_runs}}
