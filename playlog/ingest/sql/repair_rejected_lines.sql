WITH faulty AS (
    SELECT *, seconds >= 1e12 AND seconds < 1e13 AS in_milliseconds
    FROM {{validated_lines}} JOIN {{json_records}} USING (file_path, line_no)
    WHERE reason IN ('bad_time', 'bad_metadata')
      AND coalesce(metadata.type, 'null') IN ('object', 'null')
      AND coalesce(title.type, 'null') IN ('string', 'null')
      AND coalesce(artist.type, 'null') IN ('string', 'null')
)
SELECT file_path, line_no, user_id, track_id, track_name, artist_name,
       make_timestamp(floor(if(in_milliseconds, seconds / 1000, seconds))::BIGINT * 1000000) AS listened_at,
       concat_ws('+', if(in_milliseconds, 'milliseconds', NULL),
                 if('null' IN (metadata.type, title.type, artist.type), 'null_names', NULL)) AS repairs
FROM faulty
WHERE in_milliseconds OR (seconds >= -62135596800 AND seconds < 253402300800)
