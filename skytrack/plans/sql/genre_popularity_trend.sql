-- Credited plays per release year and genre, with the genre's share of the year.
WITH t AS (
  SELECT song_id, artist_id, CASE WHEN regexp_full_match(year, '[0-9]+') THEN CAST(year AS BIGINT) END AS y
  FROM tracks),
g AS (
  SELECT CAST(t.y AS INTEGER) AS year, a.genre, sum(coalesce(p.listen_count, 0)) AS listen_count
  FROM plays p JOIN t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE t.y >= 1 AND a.genre IS NOT NULL
  GROUP BY 1, 2)
SELECT year, genre, CAST(listen_count AS BIGINT) AS listen_count,
       CASE WHEN sum(listen_count) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE listen_count / sum(listen_count) OVER (PARTITION BY year) END AS share
FROM g
