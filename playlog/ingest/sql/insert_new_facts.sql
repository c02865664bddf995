SELECT (SELECT coalesce(max(listen_sk), 0) FROM fact_listen)
           + row_number() OVER (ORDER BY user_id, listened_at, track_sk, user_sk) AS listen_sk,
       user_sk, track_sk, listened_at
FROM {{dedup_staging}}
JOIN dim_user USING (user_id)
JOIN dim_track USING (track_id)
ANTI JOIN fact_listen USING (user_sk, track_sk, listened_at)
