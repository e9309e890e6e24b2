-- The ten artists whose songs were played most, each play credited once per artist.
WITH sa AS (SELECT DISTINCT song_id, artist_id FROM tracks),
a AS (
  SELECT sa.artist_id, sum(coalesce(p.listen_count, 0)) AS listen_count,
         count(DISTINCT p.user_id) AS n_listeners
  FROM plays p JOIN sa ON p.song_id = sa.song_id GROUP BY sa.artist_id),
n AS (SELECT artist_id, arg_min(artist_name, track_id) AS artist_name FROM tracks GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY a.listen_count DESC, a.artist_id) AS INTEGER) AS rank,
       a.artist_id, n.artist_name, CAST(a.listen_count AS BIGINT) AS listen_count, a.n_listeners
FROM a JOIN n ON a.artist_id = n.artist_id QUALIFY rank <= 10
