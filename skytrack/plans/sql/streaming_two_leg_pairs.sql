-- Final output of the streamed pairs: every ORD -> X -> JFK connection once.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
f AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT f.flight_date, f.dest AS hub, f.line_no AS first_line_no, s.line_no AS second_line_no,
       f.arr_time AS first_arr_time, s.dep_time AS second_dep_time,
       f.arr_delay + s.arr_delay AS total_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
