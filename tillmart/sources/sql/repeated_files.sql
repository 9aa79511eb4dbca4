SELECT file_id, file_name, octet_length(file_bytes)::INTEGER AS byte_count,
       min(file_id) OVER (PARTITION BY file_bytes) AS first_file_id
FROM feed_files
QUALIFY byte_count > 0 AND file_id > first_file_id
