WITH remaining AS (FROM fact_listen WHERE ingestion_ts IS NULL OR ingestion_ts < '2019-03-25')
SELECT 'fact_listen' AS table_name, listen_sk AS row_key, ingestion_ts AS loaded_at
FROM fact_listen WHERE ingestion_ts >= '2019-03-25'
UNION ALL
SELECT 'dim_user', user_sk, created_at FROM dim_user ANTI JOIN remaining USING (user_sk) WHERE created_at >= '2019-03-25'
UNION ALL
SELECT 'dim_track', track_sk, created_at FROM dim_track ANTI JOIN remaining USING (track_sk) WHERE created_at >= '2019-03-25'
