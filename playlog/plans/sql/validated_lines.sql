-- Every line with the reason for which it is rejected, or else its listen.
WITH measured AS (
    SELECT *,
           CASE WHEN instant.type = 'boolean' THEN 1
                ELSE try_cast(regexp_extract(instant.text,
                    '^[\pZ\t-\r\x1c-\x1f\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x1c-\x1f\x85]*$', 1) AS DOUBLE)
           END AS seconds,
           [
               CASE field.type WHEN 'string' THEN field.text = ''
                               WHEN 'number' THEN try_cast(field.text AS DOUBLE) = 0
                               ELSE coalesce(field.text IN ('false', '[]', '{}'), true) END
               FOR field IN [listener, track, instant]
           ] AS missing,
           [coalesce({{normalised_name}}, '') FOR name IN [title.text, artist.text]] AS names
    FROM listen_lines LEFT JOIN {{json_records}} USING (file_path, line_no)
)
SELECT file_path, line_no, line_text, seconds,
       CASE WHEN body IS NULL OR has_foreign_padding THEN 'not_json'
            WHEN list_bool_or(missing) THEN 'missing_field'
            WHEN listener.type IN ('array', 'object') OR track.type IN ('array', 'object') THEN 'bad_id'
            WHEN seconds IS NULL OR seconds < -62135596800 OR seconds >= 253402300800 THEN 'bad_time'
            WHEN metadata.type <> 'object' OR title.type <> 'string' OR artist.type <> 'string'
                THEN 'bad_metadata'
       END AS reason,
       CASE listener.type WHEN 'string' THEN listener.text WHEN 'boolean' THEN 'True'
            ELSE regexp_extract(body, '.*"user_name"\s*:\s*(-?\d[\d.eE+-]*)', 1) END AS user_id,
       CASE track.type WHEN 'string' THEN track.text WHEN 'boolean' THEN 'True'
            ELSE regexp_extract(body, '.*"recording_msid"\s*:\s*(-?\d[\d.eE+-]*)', 1) END AS track_id,
       names[1] AS track_name,
       names[2] AS artist_name,
       CASE WHEN reason IS NULL THEN make_timestamp(floor(seconds)::BIGINT * 1000000) END AS listened_at
FROM measured
