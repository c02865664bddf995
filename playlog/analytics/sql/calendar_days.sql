-- Every day from the first listen to the last.
SELECT unnest(generate_series(min(listen_date), max(listen_date), INTERVAL 1 DAY))::DATE AS listen_date
FROM {{user_days}}
