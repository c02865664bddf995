WITH marked AS (
    SELECT user_id, listened_at,
           coalesce(listened_at > lag(listened_at) OVER (PARTITION BY user_id ORDER BY listened_at)
                                  + INTERVAL 1800 SECONDS, true) AS opens
    FROM {{user_listens}}
)
SELECT user_id, session_no, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS num_listens
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listened_at)::BIGINT AS session_no FROM marked)
GROUP BY ALL
