SELECT track_id, track_name, artist_name, count(*) AS num_listens, count(DISTINCT user_id) AS num_users,
       max(listened_at) AS last_listened_at
FROM {{dedup_staging}} AS staged
WHERE track_id IN (SELECT track_id FROM dim_track)
  AND NOT EXISTS (
      FROM dim_track AS known
      WHERE known.track_id = staged.track_id
        AND known.track_name IS NOT DISTINCT FROM staged.track_name
        AND known.artist_name IS NOT DISTINCT FROM staged.artist_name
  )
GROUP BY ALL
