-- The ten genres with the most credited plays over tracks released 2000 to 2010.
WITH t AS (
  SELECT song_id, artist_id, CASE WHEN regexp_full_match(year, '[0-9]+') THEN CAST(year AS BIGINT) END AS y
  FROM tracks),
g AS (
  SELECT a.genre, sum(coalesce(p.listen_count, 0)) AS listen_count
  FROM plays p JOIN t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE t.y BETWEEN 2000 AND 2010 AND a.genre IS NOT NULL
  GROUP BY a.genre)
SELECT CAST(row_number() OVER (ORDER BY listen_count DESC, genre) AS INTEGER) AS rank, genre,
       CAST(listen_count AS BIGINT) AS listen_count
FROM g QUALIFY rank <= 10
