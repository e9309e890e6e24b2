-- Mean total arrival delay and pair count of same-day ORD -> X -> JFK connections, June 2007 to May 2008.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
f AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin <> 'ORD'),
p AS (
  SELECT f.arr_delay + s.arr_delay AS total_delay
  FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time)
SELECT avg(total_delay) AS avg_total_delay, count(*) AS n_pairs FROM p HAVING count(*) > 0
