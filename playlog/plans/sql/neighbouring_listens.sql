-- Each listen with the user's next one, if that follows within half an hour.
WITH timeline AS (
    FROM {{named_listens}} QUALIFY row_number() OVER (PARTITION BY user_id, listened_at ORDER BY listen_sk) = 1
)
SELECT track_id, artist_name,
       lead(track_id) OVER later AS next_track_id, lead(artist_name) OVER later AS next_artist_name
FROM timeline
WINDOW later AS (PARTITION BY user_id ORDER BY listened_at)
QUALIFY lead(listened_at) OVER later <= listened_at + INTERVAL 1800 SECONDS
