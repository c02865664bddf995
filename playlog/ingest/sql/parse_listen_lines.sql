SELECT file_path, line_no, user_id, track_id, track_name, artist_name, listened_at
FROM {{validated_lines}}
WHERE reason IS NULL
