-- Count and mean total delay of same-day ORD -> X -> Y -> JFK trips, June 2007 to May 2008.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
a AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest NOT IN ('ORD', 'JFK')),
b AS (SELECT * FROM legs WHERE origin NOT IN ('ORD', 'JFK') AND dest NOT IN ('ORD', 'JFK') AND origin <> dest),
c AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin NOT IN ('ORD', 'JFK')),
t AS (
  SELECT a.arr_delay + b.arr_delay + c.arr_delay AS d
  FROM a JOIN b ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.dep_time > a.arr_time
         JOIN c ON b.flight_date = c.flight_date AND b.dest = c.origin AND c.dep_time > b.arr_time)
SELECT count(*) AS n_trips, avg(d) AS avg_total_delay FROM t HAVING count(*) > 0
