SELECT nullif(user_id, '') AS user_id, nullif(track_id, '') AS track_id,
       nullif(track_name, '') AS track_name, nullif(artist_name, '') AS artist_name,
       strftime(listened_at, '%Y-%m-%d %H:%M:%S') AS listened_at
FROM stg_listens
