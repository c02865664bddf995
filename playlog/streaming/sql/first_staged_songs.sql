SELECT DISTINCT ON (user_id) *
FROM {{dedup_staging}}
ORDER BY user_id, listened_at, track_id, track_name NULLS FIRST, artist_name NULLS FIRST
