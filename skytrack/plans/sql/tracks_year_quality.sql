-- Tracks and songs by how their year text reads.
SELECT CASE WHEN year IS NULL OR year = '' THEN 'null'
            WHEN year = '0' THEN 'zero'
            WHEN regexp_full_match(year, '[0-9]+') AND CAST(year AS HUGEINT) >= 1 THEN 'valid'
            ELSE 'malformed' END AS category,
       count(*) AS n_tracks, count(DISTINCT song_id) AS n_songs
FROM tracks GROUP BY 1
