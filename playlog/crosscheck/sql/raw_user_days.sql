-- Usable lines per user and day, with the place of the first.
SELECT user_id, listened_at::DATE AS listen_date, count(*) AS num_listens, min(place) AS place
FROM (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS place FROM {{raw_listens_load}})
GROUP BY ALL
