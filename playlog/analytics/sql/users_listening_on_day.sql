SELECT count(*) AS num_users FROM {{user_days}} WHERE listen_date = DATE '2019-03-01'
