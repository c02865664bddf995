WITH distinct_rows AS (
    SELECT CASE WHEN user_id NOT IN (SELECT user_id FROM dim_user) THEN 'unknown_user'
                WHEN track_id NOT IN (SELECT track_id FROM dim_track) THEN 'unknown_track'
                WHEN is_stored THEN 'stored' ELSE 'new' END AS outcome
    FROM {{dedup_staging}}
    LEFT JOIN (SELECT *, true AS is_stored FROM {{track_plays}}) USING (user_id, track_id, listened_at)
),
staged AS (SELECT user_id IS NULL OR track_id IS NULL OR listened_at IS NULL AS is_incomplete FROM stg_listens)
SELECT 'incomplete' AS outcome, count(*) AS num_rows FROM staged WHERE is_incomplete
UNION ALL
SELECT 'repeated', count(*) - (SELECT count(*) FROM distinct_rows) FROM staged WHERE NOT is_incomplete
UNION ALL
SELECT name, count(outcome)
FROM unnest(['stored', 'new', 'unknown_user', 'unknown_track']) AS outcomes(name)
LEFT JOIN distinct_rows ON outcome = name
GROUP BY name
