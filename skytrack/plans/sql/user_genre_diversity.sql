-- Per user: genres with credited plays, total credited plays and the entropy (bits) of their spread.
WITH g AS (
  SELECT p.user_id, a.genre, sum(coalesce(p.listen_count, 0)) AS c
  FROM plays p JOIN tracks t ON p.song_id = t.song_id JOIN artist_tags a ON a.artist_id = t.artist_id
  WHERE a.genre IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, count(*) AS n_genres, sum(c) AS total FROM g GROUP BY 1)
SELECT u.user_id, u.n_genres, CAST(u.total AS BIGINT) AS listen_count,
       CASE WHEN u.total > 0
            THEN coalesce(sum(CASE WHEN g.c > 0 THEN -(g.c / u.total) * log2(g.c / u.total) END), 0)
       END AS entropy
FROM u JOIN g ON g.user_id = u.user_id
GROUP BY u.user_id, u.n_genres, u.total
