SELECT scope, key AS field_name, type AS json_type, count(*) AS num_lines, count(DISTINCT file_path) AS num_files
FROM {{json_fields}}
WHERE key IS NOT NULL AND NOT has_foreign_padding
GROUP BY ALL
