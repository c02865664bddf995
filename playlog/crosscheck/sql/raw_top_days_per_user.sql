SELECT user_id, listen_date, num_listens
FROM {{raw_user_days}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY num_listens DESC, place) <= 3
ORDER BY user_id, num_listens DESC, place
