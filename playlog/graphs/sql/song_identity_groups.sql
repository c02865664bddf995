WITH RECURSIVE links AS (
    SELECT DISTINCT one.track_id, other.track_id AS other_id
    FROM dim_track AS one JOIN dim_track AS other USING (track_name, artist_name)
),
reached(track_id, other_id) AS (
    SELECT DISTINCT track_id, track_id FROM dim_track
    UNION
    SELECT reached.track_id, links.other_id FROM reached JOIN links ON links.track_id = reached.other_id
)
SELECT track_id, min(other_id) AS song_id, count(*) AS group_size FROM reached GROUP BY track_id
