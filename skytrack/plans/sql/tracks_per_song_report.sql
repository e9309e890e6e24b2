-- Songs delivered as two or more tracks.
SELECT song_id, count(*) AS n_tracks, count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT year) AS n_years
FROM tracks GROUP BY song_id HAVING count(*) >= 2
