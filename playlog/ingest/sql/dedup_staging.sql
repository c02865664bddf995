SELECT DISTINCT user_id, track_id, track_name, artist_name, listened_at
FROM stg_listens
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listened_at IS NOT NULL
