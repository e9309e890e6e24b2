WITH songs AS (SELECT DISTINCT artist_id, release, song_id FROM tracks WHERE release <> ''),
albums AS (SELECT artist_id, release, count(*) AS n_songs FROM songs GROUP BY ALL HAVING count(*) > 1),
listened AS (
  SELECT artist_id, release, user_id, count(DISTINCT song_id) AS n FROM songs JOIN plays USING (song_id) GROUP BY ALL)
SELECT a.artist_id, a.release, a.n_songs, count(l.user_id) AS n_listeners,
       count(*) FILTER (l.n = a.n_songs) AS n_complete,
       CASE WHEN count(l.user_id) > 0 THEN count(*) FILTER (l.n = a.n_songs) / count(l.user_id) END AS complete_share
FROM albums a LEFT JOIN listened l ON a.artist_id = l.artist_id AND a.release = l.release
GROUP BY a.artist_id, a.release, a.n_songs
