-- Distinct users who played at least one song credited to each genre.
SELECT a.genre, count(DISTINCT p.user_id) AS n_listeners
FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
WHERE a.genre IS NOT NULL GROUP BY a.genre
