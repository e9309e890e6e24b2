-- The ten most played songs with their number of listeners.
WITH s AS (
  SELECT song_id, sum(coalesce(listen_count, 0)) AS listen_count, count(DISTINCT user_id) AS n_listeners
  FROM plays GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY listen_count DESC, song_id) AS INTEGER) AS rank, song_id,
       CAST(listen_count AS BIGINT) AS listen_count, n_listeners
FROM s QUALIFY rank <= 10
