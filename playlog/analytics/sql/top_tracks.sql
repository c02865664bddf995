SELECT row_number() OVER (ORDER BY num_plays DESC, track_id)::INT AS chart_rank,
       track_id, track_name, artist_name, num_plays, num_listeners
FROM (SELECT track_id, count(*) AS num_plays, count(DISTINCT user_id) AS num_listeners FROM {{track_plays}} GROUP BY ALL)
JOIN (SELECT DISTINCT ON (track_id) * FROM dim_track ORDER BY track_sk) USING (track_id)
QUALIFY chart_rank <= 100
