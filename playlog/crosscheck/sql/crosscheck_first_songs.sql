WITH cleaned AS (
    SELECT user_id, listened_at, {{null_tokens}} AS tokens,
           [{{normalised_name}} FOR name IN [track_name, artist_name]] AS names
    FROM {{raw_first_song_per_user}}
),
sent AS (
    SELECT user_id, listened_at,
           CASE WHEN NOT list_contains(tokens, names[1]) THEN names[1] END AS track_name,
           CASE WHEN NOT list_contains(tokens, names[2]) THEN names[2] END AS artist_name
    FROM cleaned
),
kept AS (SELECT DISTINCT ON (user_id) * FROM {{facts_of_all_lines}} ORDER BY listened_at, listen_sk)
SELECT user_id, sent.listened_at AS raw_listened_at, kept.listened_at AS stored_listened_at,
       CASE WHEN kept.listened_at IS NULL THEN 'raw_only'
            WHEN sent.listened_at IS NULL THEN 'stored_only'
            WHEN floor(epoch(sent.listened_at)) <> epoch(kept.listened_at) THEN 'other_time'
            WHEN sent.track_name IS DISTINCT FROM kept.track_name
              OR sent.artist_name IS DISTINCT FROM kept.artist_name THEN 'other_song'
            ELSE 'same' END AS verdict
FROM sent FULL JOIN kept USING (user_id)
