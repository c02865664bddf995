SELECT user_id, count(listen_sk) AS num_listens,
       count(DISTINCT (track_id, listened_at)) FILTER (track_id IS NOT NULL) AS num_plays,
       count(DISTINCT track_id) AS num_tracks, count(DISTINCT artist_name) AS num_artists,
       count(DISTINCT listened_at::DATE) AS active_days,
       min(listened_at) AS first_listened_at, max(listened_at) AS last_listened_at
FROM dim_user LEFT JOIN fact_listen USING (user_sk) LEFT JOIN dim_track USING (track_sk)
GROUP BY user_id
