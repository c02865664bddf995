SELECT (SELECT coalesce(max(listen_sk), 0) FROM fact_listen)
           + row_number() OVER (ORDER BY user_id, listened_at, track_sk, user_sk) AS listen_sk,
       user_sk, user_id, track_sk, track_id, tracks.track_name, tracks.artist_name, listened_at
FROM {{dedup_staging}}
JOIN {{upsert_user_dimension}} AS users USING (user_id)
JOIN {{upsert_track_dimension}} AS tracks USING (track_id)
ANTI JOIN fact_listen USING (user_sk, track_sk, listened_at)
