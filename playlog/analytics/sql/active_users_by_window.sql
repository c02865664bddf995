SELECT days.listen_date,
       count(DISTINCT user_id) FILTER (days.listen_date = seen.listen_date) AS active_1,
       count(DISTINCT user_id) FILTER (days.listen_date - seen.listen_date < 7) AS active_7,
       count(DISTINCT user_id) AS active_28,
       active_1 / active_28 AS stickiness
FROM (SELECT DISTINCT listen_date FROM {{user_days}}) AS days
JOIN {{user_days}} AS seen ON days.listen_date - seen.listen_date BETWEEN 0 AND 27
GROUP BY days.listen_date
