-- Genre texts that differ only in letter case or surrounding white space.
WITH t AS (
  SELECT genre, lower(regexp_replace(genre, '^\s+|\s+$', '', 'g')) AS normalized,
         count(DISTINCT artist_id) AS n_artists
  FROM artist_tags WHERE genre IS NOT NULL GROUP BY genre)
SELECT genre, normalized, n_artists FROM t
QUALIFY count(*) OVER (PARTITION BY normalized) >= 2
