-- The five songs credited with the most plays in each genre.
WITH g AS (
  SELECT a.genre, p.song_id, sum(coalesce(p.listen_count, 0)) AS listen_count
  FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE a.genre IS NOT NULL GROUP BY 1, 2)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY listen_count DESC, song_id) AS INTEGER) AS rank,
       song_id, CAST(listen_count AS BIGINT) AS listen_count
FROM g QUALIFY rank <= 5
