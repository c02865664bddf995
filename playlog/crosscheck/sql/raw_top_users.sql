SELECT user_id, sum(num_listens)::BIGINT AS num_listens
FROM {{raw_user_days}}
GROUP BY user_id
ORDER BY 2 DESC, min(place)
LIMIT 10
