SELECT track_sk, track_id, track_name, artist_name, false AS is_new FROM dim_track
UNION ALL
SELECT (SELECT coalesce(max(track_sk), 0) FROM dim_track)
           + row_number() OVER (ORDER BY track_id, track_name NULLS FIRST, artist_name NULLS FIRST),
       *, true
FROM (SELECT DISTINCT track_id, track_name, artist_name FROM {{dedup_staging}} ANTI JOIN dim_track USING (track_id))
