WITH fans AS (
    SELECT user_id, artist_name FROM {{artist_plays}} GROUP BY user_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_name) <= 20
),
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_name) AS num_fans FROM fans),
pairs AS (
    SELECT one.artist_name, other.artist_name AS related_artist, count(*) AS common_fans,
           count(*) / (max(one.num_fans) + max(other.num_fans) - count(*)) AS similarity
    FROM sized AS one JOIN sized AS other ON one.user_id = other.user_id AND one.artist_name <> other.artist_name
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT artist_name,
       row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, related_artist)::INT AS related_rank,
       related_artist, common_fans, similarity
FROM pairs
QUALIFY related_rank <= 5
