FROM (SELECT user_id, listened_at::DATE AS listen_date, count(*) AS num_listens FROM {{dedup_staging}} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY num_listens DESC, listen_date) <= 3
