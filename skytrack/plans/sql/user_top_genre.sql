-- Each user's most credited genre, its total, and the user's number of genres.
WITH g AS (
  SELECT p.user_id, a.genre, sum(coalesce(p.listen_count, 0)) AS listen_count
  FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE a.genre IS NOT NULL GROUP BY 1, 2)
SELECT user_id, genre, CAST(listen_count AS BIGINT) AS listen_count,
       count(*) OVER (PARTITION BY user_id) AS n_genres
FROM g QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, genre) = 1
