SELECT user_sk, user_id, false AS is_new FROM dim_user
UNION ALL
SELECT (SELECT coalesce(max(user_sk), 0) FROM dim_user) + row_number() OVER (ORDER BY user_id), user_id, true
FROM (SELECT user_id FROM {{dedup_staging}} EXCEPT SELECT user_id FROM dim_user)
