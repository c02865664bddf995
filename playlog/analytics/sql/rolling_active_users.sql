SELECT listen_date, count(*) AS number_active_users,
       floor(10000 * count(*) / (SELECT count(*) FROM dim_user) + 0.5) / 100 AS percentage_active_users
FROM {{active_user_days}} SEMI JOIN {{user_days}} USING (listen_date)
GROUP BY listen_date
ORDER BY listen_date
