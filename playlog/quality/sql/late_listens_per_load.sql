SELECT load_date, count(*) AS num_facts,
       count(*) FILTER (load_date - listen_date > 1) AS num_late,
       count(*) FILTER (load_date < listen_date) AS num_ahead,
       max(load_date - listen_date)::INT AS max_delay_days,
       count(DISTINCT listen_date) AS days_touched
FROM (SELECT ingestion_ts::DATE AS load_date, listened_at::DATE AS listen_date FROM fact_listen)
GROUP BY load_date
