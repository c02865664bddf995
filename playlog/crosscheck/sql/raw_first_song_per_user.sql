SELECT DISTINCT ON (user_id) user_id, track_name, artist_name, listened_at
FROM {{raw_listens_load}}
ORDER BY user_id, listened_at, file_path, line_no
