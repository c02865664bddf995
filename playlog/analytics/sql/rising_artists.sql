WITH weekly AS (
    SELECT date_trunc('week', listened_at)::DATE AS week_start, artist_name, count(DISTINCT user_id) AS num_listeners
    FROM {{artist_plays}} GROUP BY ALL
),
known AS (
    SELECT week_start, count(*) OVER (ORDER BY week_start RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS weeks
    FROM (SELECT DISTINCT week_start FROM weekly)
    QUALIFY weeks > 0
),
compared AS (
    SELECT weekly.*, coalesce(sum(earlier.num_listeners), 0) / any_value(weeks) AS usual_listeners
    FROM weekly JOIN known USING (week_start) LEFT JOIN weekly AS earlier
        ON earlier.artist_name = weekly.artist_name AND weekly.week_start - earlier.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, artist_name)::INT AS rise_rank,
       artist_name, num_listeners, usual_listeners, rise
FROM (SELECT *, (num_listeners - usual_listeners) / sqrt(usual_listeners + 1) AS rise FROM compared)
WHERE rise > 0
QUALIFY rise_rank <= 10
