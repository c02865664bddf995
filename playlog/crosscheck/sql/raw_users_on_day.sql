SELECT count(*) AS num_users FROM {{raw_user_days}} WHERE listen_date = DATE '2019-03-01'
