SELECT DISTINCT * FROM staged_files WHERE listed_at = (SELECT max(listed_at) FROM staged_files)
