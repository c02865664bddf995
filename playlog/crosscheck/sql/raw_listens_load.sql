WITH timed AS (
    SELECT *, CASE instant.type WHEN 'boolean' THEN (instant.text = 'true')::DOUBLE
                                WHEN 'number' THEN try_cast(instant.text AS DOUBLE) END AS seconds
    FROM {{json_records}}
)
SELECT file_path, line_no, listener.text AS user_id, title.text AS track_name, artist.text AS artist_name,
       make_timestamp(trunc(seconds)::BIGINT * 1000000 + round_even((seconds - trunc(seconds)) * 1e6, 0)::BIGINT)
           AS listened_at
FROM timed
WHERE listener.type = 'string' AND title IS NOT NULL AND artist IS NOT NULL
  AND seconds >= -62135596800 AND seconds < 253402300800
