-- Two-leg connection count and mean total delay for every origin and destination pair.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5)
SELECT a.origin, b.dest, count(*) AS n_pairs, avg(a.arr_delay + b.arr_delay) AS avg_total_delay
FROM legs a JOIN legs b
  ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.dep_time > a.arr_time
WHERE a.origin <> b.dest AND a.dest <> b.dest AND b.origin <> a.origin
GROUP BY a.origin, b.dest
