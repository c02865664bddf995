SELECT listen_sk, user_sk, track_sk, listened_at, ingestion_ts, count(*) OVER play AS copies
FROM fact_listen LEFT JOIN dim_track USING (track_sk)
WINDOW play AS (PARTITION BY user_sk, listened_at, track_id, CASE WHEN track_id IS NULL THEN track_sk END)
QUALIFY listen_sk = min(listen_sk) OVER play
