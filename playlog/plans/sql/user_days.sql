-- Listens per user and day.
SELECT user_id, listen_date, count(*) AS num_listens FROM {{user_listens}} GROUP BY ALL
