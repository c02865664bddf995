-- One row per JSON object line, with the type and text of each field that a listen uses.
SELECT file_path, line_no, body, has_foreign_padding,
       any_value(field) FILTER (scope = 'record' AND key = 'user_name') AS listener,
       any_value(field) FILTER (scope = 'record' AND key = 'recording_msid') AS track,
       any_value(field) FILTER (scope = 'record' AND key = 'listened_at') AS instant,
       any_value(field) FILTER (scope = 'record' AND key = 'track_metadata') AS metadata,
       any_value(field) FILTER (scope = 'track_metadata' AND key = 'track_name') AS title,
       any_value(field) FILTER (scope = 'track_metadata' AND key = 'artist_name') AS artist
FROM (SELECT *, {'type': type, 'text': text} AS field FROM {{json_fields}})
GROUP BY ALL
