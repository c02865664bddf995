-- The facts found in both dimensions.
SELECT listen_sk, user_id, track_id, track_name, artist_name, listened_at
FROM fact_listen JOIN dim_user USING (user_sk) JOIN dim_track USING (track_sk)
