-- Every genre ranked by credited plays over all tracks.
WITH g AS (
  SELECT a.genre, sum(coalesce(p.listen_count, 0)) AS listen_count
  FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE a.genre IS NOT NULL GROUP BY a.genre)
SELECT genre, CAST(listen_count AS BIGINT) AS listen_count,
       CAST(row_number() OVER (ORDER BY listen_count DESC, genre) AS INTEGER) AS rank
FROM g
