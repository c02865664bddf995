SELECT user_id, listen_date, count(*) AS num_listens,
       CASE count(*) FILTER (ingestion_ts >= TIMESTAMP '2019-03-01')
            WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM {{user_listens}}
GROUP BY user_id, listen_date
