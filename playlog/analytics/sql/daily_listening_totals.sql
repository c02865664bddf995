SELECT listen_date, count(*) AS num_listens, count(DISTINCT user_id) AS num_users,
       count(DISTINCT user_id) FILTER (listen_date = first_date) AS new_users,
       count(DISTINCT track_id) AS num_tracks
FROM (SELECT *, min(listen_date) OVER (PARTITION BY user_id) AS first_date FROM {{user_listens}})
LEFT JOIN dim_track USING (track_sk)
GROUP BY listen_date
