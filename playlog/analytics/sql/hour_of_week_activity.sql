SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day,
       count(user_id) AS num_listens, count(DISTINCT user_id) AS num_users
FROM range(168) AS slots(slot)
LEFT JOIN {{user_listens}} ON slot = (isodow(listened_at) - 1) * 24 + hour(listened_at)
GROUP BY slot
