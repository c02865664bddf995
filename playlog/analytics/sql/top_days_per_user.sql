SELECT user_id, num_listens, listen_date
FROM {{user_days}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY num_listens DESC, listen_date) <= 3
ORDER BY user_id, num_listens DESC, listen_date
