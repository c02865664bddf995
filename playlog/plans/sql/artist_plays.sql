-- Plays of artists, in which spellings and repeats count once.
SELECT DISTINCT user_id, artist_name, listened_at FROM {{named_listens}} WHERE artist_name IS NOT NULL
