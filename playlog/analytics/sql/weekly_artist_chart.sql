WITH plays AS (
    SELECT date_trunc('week', listened_at)::DATE AS week_start, artist_name, count(*) AS num_plays
    FROM {{artist_plays}} GROUP BY ALL
),
chart AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY num_plays DESC, artist_name)::INT AS chart_rank,
           artist_name, num_plays
    FROM plays QUALIFY chart_rank <= 10
)
SELECT chart.*, previous.chart_rank AS previous_rank
FROM chart LEFT JOIN chart AS previous
    ON previous.artist_name = chart.artist_name AND previous.week_start = chart.week_start - 7
