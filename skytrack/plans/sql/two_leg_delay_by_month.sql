-- Two-leg ORD -> X -> JFK pair count and mean total delay per first-leg year and month.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
f AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT f.year, f.month, count(*) AS n_pairs, avg(f.arr_delay + s.arr_delay) AS avg_total_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
GROUP BY f.year, f.month
