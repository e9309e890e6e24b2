-- Pairs of genres tagging the same artists, with the number of such artists.
WITH t AS (SELECT DISTINCT artist_id, genre FROM artist_tags WHERE genre IS NOT NULL)
SELECT x.genre AS genre_a, y.genre AS genre_b, count(DISTINCT x.artist_id) AS n_artists
FROM t x JOIN t y ON x.artist_id = y.artist_id AND x.genre < y.genre
GROUP BY 1, 2
