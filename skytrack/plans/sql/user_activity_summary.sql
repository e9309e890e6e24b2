-- Per user: distinct songs, total plays and most played song.
WITH us AS (
  SELECT user_id, song_id, sum(coalesce(listen_count, 0)) AS c FROM plays GROUP BY 1, 2)
SELECT user_id, count(*) AS n_songs, CAST(sum(c) AS BIGINT) AS listen_count,
       arg_min(song_id, (-c, song_id)) AS top_song
FROM us GROUP BY user_id
