-- Plays of tracks, in which spellings and repeats count once.
SELECT DISTINCT user_id, track_id, listened_at FROM {{named_listens}}
