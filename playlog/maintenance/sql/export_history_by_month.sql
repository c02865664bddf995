SELECT date_trunc('month', listened_at)::DATE AS listen_month, count(*) AS num_rows,
       count(DISTINCT user_id) AS num_users, count(DISTINCT track_id) AS num_tracks,
       min(listened_at) AS first_listened_at, max(listened_at) AS last_listened_at
FROM {{named_listens}}
GROUP BY ALL
