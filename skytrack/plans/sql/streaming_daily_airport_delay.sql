-- Daily mean arrival delay per origin after a ten-day watermark applied delivery by delivery.
WITH files AS (
  SELECT source_file, max(flight_date) AS max_date,
         row_number() OVER (ORDER BY min(received_at), source_file) AS seq
  FROM flights GROUP BY source_file),
marks AS (
  SELECT source_file,
         max(max_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 DAY AS watermark
  FROM files),
kept AS (
  SELECT f.* FROM flights f JOIN marks m ON f.source_file = m.source_file
  WHERE f.flight_date IS NOT NULL AND (m.watermark IS NULL OR f.flight_date >= m.watermark))
SELECT origin, flight_date, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay
FROM kept WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL
GROUP BY origin, flight_date
