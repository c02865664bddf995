SELECT track_id, count(DISTINCT track_sk) AS spellings, count(listen_sk) AS fact_rows,
       count(DISTINCT (user_sk, listened_at)) FILTER (listen_sk IS NOT NULL) AS plays,
       fact_rows - plays AS surplus_rows
FROM dim_track LEFT JOIN fact_listen USING (track_sk)
GROUP BY track_id
HAVING spellings > 1
