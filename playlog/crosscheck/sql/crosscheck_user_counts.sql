SELECT user_id, count(*) FILTER (is_raw) AS raw_listens, count(*) FILTER (NOT is_raw) AS stored_listens,
       stored_listens - raw_listens AS difference
FROM (SELECT user_id, true AS is_raw FROM {{raw_listens_load}} UNION ALL SELECT user_id, false FROM {{facts_of_all_lines}})
GROUP BY user_id
