WITH moves AS (
    SELECT track_id, next_track_id, count(*) AS num_transitions
    FROM {{neighbouring_listens}} WHERE track_id <> next_track_id GROUP BY ALL
)
SELECT track_id,
       row_number() OVER (PARTITION BY track_id ORDER BY num_transitions DESC, next_track_id)::INT AS next_rank,
       next_track_id, num_transitions,
       num_transitions / sum(num_transitions) OVER (PARTITION BY track_id) AS share
FROM moves
QUALIFY next_rank <= 3
