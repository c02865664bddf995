-- The days on which each user counts as active: those of a listen and the six after it.
SELECT DISTINCT user_id, listen_date + unnest(range(7))::INT AS listen_date FROM {{user_days}}
