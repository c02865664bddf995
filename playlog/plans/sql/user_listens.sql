-- The facts of known users.
SELECT user_id, fact_listen.*, listened_at::DATE AS listen_date
FROM fact_listen JOIN dim_user USING (user_sk)
