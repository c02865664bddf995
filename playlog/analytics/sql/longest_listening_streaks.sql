WITH marked AS (
    SELECT *, lag(listen_date) OVER (PARTITION BY user_id ORDER BY listen_date) IS DISTINCT FROM listen_date - 1 AS opens
    FROM {{user_days}}
),
streaks AS (
    SELECT user_id, min(listen_date) AS streak_start, max(listen_date) AS streak_end, count(*)::INT AS streak_days
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listen_date) AS streak FROM marked)
    GROUP BY user_id, streak
)
SELECT *, count(*) OVER (PARTITION BY user_id) AS num_streaks
FROM streaks
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY streak_days DESC, streak_start) = 1
