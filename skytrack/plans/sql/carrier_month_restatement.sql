WITH states AS (
  SELECT *, 'latest' AS state FROM flights
  UNION ALL
  SELECT *, 'first' AS state FROM flights
  WHERE source_file LIKE format('%ontime\_{:04d}\_{:02d}%', year, month) ESCAPE '\'),
newest AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, carrier, year, month, day, flight_num, origin, dest ORDER BY received_at DESC, line_no DESC) = 1)
SELECT carrier, year, month,
       count(*) FILTER (state = 'first') AS n_first, avg(arr_delay) FILTER (state = 'first') AS avg_first,
       count(*) FILTER (state = 'latest') AS n_latest, avg(arr_delay) FILTER (state = 'latest') AS avg_latest,
       avg(arr_delay) FILTER (state = 'latest') - avg(arr_delay) FILTER (state = 'first') AS change
FROM newest
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled <> 1
GROUP BY carrier, year, month
