WITH delivered AS (
    SELECT DISTINCT file_path, user_id, track_id, listened_at FROM {{parse_listen_lines}} WHERE file_path ILIKE '%.json'
)
SELECT first_file, file_path AS later_file, count(*) AS shared_listens
FROM (SELECT file_path, min(file_path) OVER (PARTITION BY user_id, track_id, listened_at) AS first_file FROM delivered)
WHERE file_path <> first_file
GROUP BY ALL
