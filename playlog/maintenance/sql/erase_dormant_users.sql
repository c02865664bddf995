WITH keys AS (
    SELECT user_sk, user_id, count(listen_sk) AS facts_before, count(*) FILTER (listened_at >= '2019-01-01') AS recent
    FROM dim_user LEFT JOIN fact_listen USING (user_sk) GROUP BY ALL
)
SELECT user_sk, sum(recent) OVER (PARTITION BY user_id) = 0 AS erased, facts_before,
       if(erased, 0, facts_before) AS facts_after
FROM keys
