WITH marked AS (
    SELECT user_id, listened_at,
           coalesce(listened_at > lag(listened_at) OVER (PARTITION BY user_id ORDER BY listened_at)
                                  + INTERVAL 1800 SECONDS, true) AS opens
    FROM (SELECT DISTINCT user_id, track_id, listened_at FROM {{dedup_staging}})
)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS num_plays
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listened_at) AS session_no FROM marked)
GROUP BY user_id, session_no
