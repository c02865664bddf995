WITH weeks AS (
    SELECT user_id, count(*) AS listens, count(DISTINCT hour(listened_at)) AS hours
    FROM {{user_listens}} GROUP BY user_id, date_trunc('week', listen_date)
)
SELECT user_id, count(*) AS active_weeks, count(*) FILTER (hours >= 22) AS sleepless_weeks,
       sum(listens)::BIGINT AS num_listens, sum(listens) / (SELECT count(*) FROM fact_listen) AS share
FROM weeks
GROUP BY user_id
HAVING sleepless_weeks > 0
