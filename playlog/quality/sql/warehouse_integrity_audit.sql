WITH keys AS (
    SELECT 'user', user_sk FROM dim_user
    UNION ALL SELECT 'track', track_sk FROM dim_track
    UNION ALL SELECT 'fact', listen_sk FROM fact_listen
)
SELECT 'repeated_key' AS check_name, count(*) AS violations FROM (SELECT * FROM keys GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'repeated_user_id', count(*) FROM (SELECT user_id FROM dim_user GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'repeated_track_id', count(*) FROM (SELECT track_id FROM dim_track GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'fact_without_user', count(*) FROM fact_listen ANTI JOIN dim_user USING (user_sk)
UNION ALL SELECT 'fact_without_track', count(*) FROM fact_listen ANTI JOIN dim_track USING (track_sk)
UNION ALL SELECT 'user_without_facts', count(*) FROM dim_user ANTI JOIN fact_listen USING (user_sk)
UNION ALL SELECT 'track_without_facts', count(*) FROM dim_track ANTI JOIN fact_listen USING (track_sk)
UNION ALL SELECT 'surplus_facts', count(*) - count(DISTINCT (user_sk, track_sk, listened_at)) FROM fact_listen
UNION ALL SELECT 'listened_after_load', count(*) FROM fact_listen WHERE listened_at > ingestion_ts
