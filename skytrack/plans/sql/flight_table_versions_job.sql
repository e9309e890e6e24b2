WITH files AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY min(received_at), source_file) AS INTEGER) AS version
  FROM flights GROUP BY source_file),
states AS (
  SELECT v.version, v.source_file AS file, f.* EXCLUDE (source_file)
  FROM files v JOIN files e ON e.version <= v.version JOIN flights f ON f.source_file = e.source_file
  QUALIFY row_number() OVER (PARTITION BY v.version, carrier, year, month, day, flight_num, origin, dest ORDER BY received_at DESC, line_no DESC) = 1),
compared AS (
  SELECT *, row(flight_date, arr_delay, cancelled, diverted) AS outcome,
         lag(row(flight_date, arr_delay, cancelled, diverted)) OVER k AS before, row_number() OVER k AS nth
  FROM states
  WINDOW k AS (PARTITION BY carrier, year, month, day, flight_num, origin, dest ORDER BY version))
SELECT version, file AS source_file, count(*) AS n_flights, count(*) FILTER (nth = 1) AS n_new,
       count(*) FILTER (nth > 1 AND outcome IS DISTINCT FROM before) AS n_changed, avg(arr_delay) AS avg_arr_delay
FROM compared
GROUP BY version, file
