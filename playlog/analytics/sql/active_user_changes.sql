WITH today AS (SELECT *, true AS is_active FROM {{active_user_days}}),
yesterday AS (SELECT user_id, listen_date + 1 AS listen_date, true AS was_active FROM today),
states AS (
    SELECT *, listen_date = min(listen_date) OVER (PARTITION BY user_id) AS is_new
    FROM today FULL JOIN yesterday USING (user_id, listen_date)
)
SELECT listen_date, count(is_active) AS active_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (was_active IS NULL AND NOT is_new) AS returned_users,
       count(*) FILTER (was_active AND is_active IS NULL) AS lapsed_users
FROM {{calendar_days}} LEFT JOIN states USING (listen_date)
GROUP BY listen_date
