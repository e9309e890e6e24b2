-- For each ORD first leg, the earliest onward JFK leg of a valid same-day connection.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
f AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin <> 'ORD'),
p AS (
  SELECT f.line_no AS first_line_no, s.line_no AS second_line_no, f.flight_date, f.dest AS hub,
         CAST((s.dep_time // 100) * 60 + s.dep_time % 100 - (f.arr_time // 100) * 60 - f.arr_time % 100 AS INTEGER) AS layover_minutes,
         f.arr_delay + s.arr_delay AS total_delay,
         row_number() OVER (PARTITION BY f.line_no ORDER BY s.dep_time, s.line_no) AS rn
  FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time)
SELECT first_line_no, second_line_no, flight_date, hub, layover_minutes, total_delay FROM p WHERE rn = 1
