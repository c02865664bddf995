-- The facts that loading all lines as one file into an empty warehouse stores.
WITH staged AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (file_path) FROM {{staged_lines}}),
users AS (SELECT *, row_number() OVER (ORDER BY user_id) AS user_sk FROM (SELECT DISTINCT user_id FROM staged)),
tracks AS (
    SELECT *, row_number() OVER (ORDER BY track_id, track_name NULLS FIRST, artist_name NULLS FIRST) AS track_sk
    FROM (SELECT DISTINCT track_id, track_name, artist_name FROM staged)
)
SELECT row_number() OVER (ORDER BY user_id, listened_at, track_sk) AS listen_sk,
       user_sk, user_id, track_sk, track_id, tracks.track_name, tracks.artist_name, listened_at
FROM staged JOIN users USING (user_id) JOIN tracks USING (track_id)
