WITH plays AS (
    SELECT user_id, track_id, date_trunc('month', listened_at)::DATE AS listen_month,
           min(listen_month) OVER (PARTITION BY user_id, track_id) AS first_month
    FROM {{track_plays}}
),
months AS (
    SELECT user_id, listen_month, count(*) AS num_plays, count(DISTINCT track_id) AS num_tracks,
           count(DISTINCT track_id) FILTER (listen_month = first_month) AS new_tracks
    FROM plays GROUP BY ALL
)
SELECT *, sum(new_tracks) OVER (PARTITION BY user_id ORDER BY listen_month)::BIGINT AS tracks_so_far FROM months
