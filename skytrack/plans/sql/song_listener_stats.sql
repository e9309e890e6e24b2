-- Per song: play rows, distinct listeners, total and largest play count.
SELECT song_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_listeners,
       CAST(sum(coalesce(listen_count, 0)) AS BIGINT) AS listen_count, max(listen_count) AS max_count
FROM plays GROUP BY song_id
