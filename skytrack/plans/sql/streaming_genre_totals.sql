-- Final running totals of streamed plays per genre.
SELECT a.genre, CAST(sum(coalesce(p.listen_count, 0)) AS BIGINT) AS listen_count
FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
WHERE a.genre IS NOT NULL GROUP BY a.genre
