SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY num_plays DESC, artist_name)::INT AS artist_rank,
       artist_name, num_plays, num_plays / sum(num_plays) OVER (PARTITION BY user_id) AS share
FROM (SELECT user_id, artist_name, count(*) AS num_plays FROM {{artist_plays}} GROUP BY ALL)
QUALIFY artist_rank <= 3
