WITH users AS (SELECT user_id, min(user_sk) AS user_sk FROM dim_user GROUP BY ALL),
tracks AS (SELECT track_id, min(track_sk) AS track_sk FROM dim_track GROUP BY ALL)
SELECT user_id, track_id, listened_at, user_sk, track_sk,
       CASE WHEN user_sk IS NULL THEN 'unknown_user' WHEN track_sk IS NULL THEN 'unknown_track'
            WHEN is_stored THEN 'stored' ELSE 'new' END AS status
FROM stg_listens
LEFT JOIN users USING (user_id)
LEFT JOIN tracks USING (track_id)
LEFT JOIN (SELECT *, true AS is_stored FROM {{track_plays}}) USING (user_id, track_id, listened_at)
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listened_at IS NOT NULL
