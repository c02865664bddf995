WITH calendar AS (
    SELECT unnest(generate_series(min(listened_at)::DATE, max(listened_at)::DATE, INTERVAL 1 DAY))::DATE AS listen_date
    FROM fact_listen
),
daily AS (
    SELECT listen_date, count(listen_sk) AS num_listens
    FROM calendar LEFT JOIN fact_listen ON listened_at::DATE = listen_date
    GROUP BY listen_date
),
yardsticks AS (
    SELECT daily.*, list_sort(list(earlier.num_listens ORDER BY earlier.listen_date DESC)[:4]) AS latest
    FROM daily JOIN daily AS earlier
        ON earlier.listen_date < daily.listen_date AND weekday(earlier.listen_date) = weekday(daily.listen_date)
    WHERE earlier.num_listens > 0
    GROUP BY ALL
),
compared AS (SELECT *, latest[(len(latest) + 1) // 2] AS low, latest[len(latest) // 2 + 1] AS high FROM yardsticks)
SELECT listen_date, num_listens, (low + high) / 2 AS usual_listens,
       CASE WHEN num_listens = 0 THEN 'missing' WHEN num_listens < low THEN 'drop' ELSE 'surge' END AS alert
FROM compared
WHERE usual_listens >= 50 AND (num_listens * 1.6::DOUBLE < low OR num_listens > high * 1.6::DOUBLE)
