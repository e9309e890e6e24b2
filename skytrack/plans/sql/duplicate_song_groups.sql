WITH RECURSIVE named AS (
  SELECT DISTINCT song_id, artist_id, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title FROM tracks),
links AS (
  SELECT DISTINCT a.song_id AS a, b.song_id AS b
  FROM named a JOIN named b ON a.artist_id = b.artist_id AND a.title = b.title
  WHERE a.title <> ''),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
grouped AS (
  SELECT a AS song_id, min(b) AS group_id, count(*) AS n_songs FROM reached GROUP BY a HAVING count(*) > 1),
totals AS (
  SELECT g.*, CAST(coalesce(p.listen_count, 0) AS BIGINT) AS listen_count
  FROM grouped g LEFT JOIN (SELECT song_id, sum(listen_count) AS listen_count FROM plays GROUP BY song_id) p USING (song_id))
SELECT song_id, group_id, n_songs, listen_count,
       CAST(sum(listen_count) OVER (PARTITION BY group_id) AS BIGINT) AS group_listen_count
FROM totals
