-- The accepted lines that still have both ids once null tokens are null.
SELECT file_path, user_id, track_id,
       CASE WHEN NOT list_contains(tokens, track_name) THEN track_name END AS track_name,
       CASE WHEN NOT list_contains(tokens, artist_name) THEN artist_name END AS artist_name,
       listened_at
FROM (SELECT *, {{null_tokens}} AS tokens FROM {{validated_lines}} WHERE reason IS NULL)
WHERE NOT list_contains(tokens, user_id) AND NOT list_contains(tokens, track_id)
