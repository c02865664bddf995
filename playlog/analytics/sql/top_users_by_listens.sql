SELECT user_id, count(*) AS num_listens FROM {{user_listens}} GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
