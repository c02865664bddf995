WITH seen AS MATERIALIZED (
    SELECT user_id, listened_at::DATE AS listen_date, true AS is_raw FROM {{raw_listens_load}}
    UNION SELECT user_id, listened_at::DATE, false FROM {{facts_of_all_lines}}
),
active AS (
    SELECT user_id, listen_date, bool_or(is_raw) AS in_raw, bool_or(NOT is_raw) AS in_stored
    FROM (SELECT user_id, listen_date + unnest(range(7))::INT AS listen_date, is_raw FROM seen)
    GROUP BY ALL
)
SELECT listen_date, count(*) FILTER (in_raw) AS raw_active, count(*) FILTER (in_stored) AS stored_active,
       count(*) FILTER (in_raw <> in_stored) AS users_differing
FROM active SEMI JOIN seen USING (listen_date)
GROUP BY listen_date
