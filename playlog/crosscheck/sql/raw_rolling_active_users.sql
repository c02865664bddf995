WITH seen AS MATERIALIZED (FROM {{raw_user_days}}),
active AS (SELECT DISTINCT user_id, listen_date + unnest(range(7))::INT AS listen_date FROM seen),
calendar AS (
    SELECT unnest(generate_series(min(listen_date), max(listen_date), INTERVAL 1 DAY))::DATE AS listen_date FROM seen
)
SELECT listen_date, count(user_id) AS number_active_users,
       round_even(10000 * count(user_id) / (SELECT count(DISTINCT user_id) FROM seen), 0) / 100
           AS percentage_active_users
FROM calendar LEFT JOIN active USING (listen_date)
GROUP BY listen_date
ORDER BY listen_date
