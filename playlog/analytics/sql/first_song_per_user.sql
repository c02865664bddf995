SELECT DISTINCT ON (user_id) user_id, track_name, artist_name, listened_at
FROM {{named_listens}}
ORDER BY user_id, listened_at, listen_sk
