-- Play rows and plays by whether they reach a genre, a track without tags, or no track.
WITH tagged AS (SELECT DISTINCT artist_id FROM artist_tags WHERE genre IS NOT NULL),
s AS (
  SELECT t.song_id, bool_or(g.artist_id IS NOT NULL) AS has_tag
  FROM tracks t LEFT JOIN tagged g ON g.artist_id = t.artist_id GROUP BY t.song_id)
SELECT CASE WHEN s.song_id IS NULL THEN 'unmatched_song' WHEN NOT s.has_tag THEN 'untagged_artist'
            ELSE 'tagged' END AS category,
       count(*) AS n_rows, CAST(sum(coalesce(p.listen_count, 0)) AS BIGINT) AS listen_count
FROM plays p LEFT JOIN s ON p.song_id = s.song_id GROUP BY 1
