WITH accounts AS (
    SELECT user_id, count(DISTINCT user_sk) AS num_keys, count(listen_sk) AS num_listens, user_id AS name
    FROM dim_user LEFT JOIN fact_listen USING (user_sk)
    GROUP BY user_id
)
SELECT plain_id, user_id, num_keys, num_listens, count(*) OVER (PARTITION BY plain_id) AS spellings
FROM (SELECT *, {{normalised_name}} AS plain_id FROM accounts)
QUALIFY spellings > 1
