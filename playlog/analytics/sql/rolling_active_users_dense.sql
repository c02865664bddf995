SELECT listen_date, count(user_id) AS number_active_users,
       floor(10000 * count(user_id) / (SELECT count(DISTINCT user_id) FROM {{user_days}}) + 0.5) / 100
           AS percentage_active_users
FROM {{calendar_days}} LEFT JOIN {{active_user_days}} USING (listen_date)
GROUP BY listen_date
ORDER BY listen_date
