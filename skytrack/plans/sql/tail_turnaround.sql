-- Ground time between consecutive legs of each aircraft on each day.
WITH l AS (
  SELECT line_no, tail_num, flight_date, dest, arr_time,
         lead(line_no) OVER w AS next_line_no, lead(origin) OVER w AS next_origin,
         lead(dep_time) OVER w AS next_dep_time
  FROM flights
  WHERE tail_num IS NOT NULL AND flight_date IS NOT NULL AND dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND cancelled = 0
  WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY dep_time, line_no))
SELECT line_no, next_line_no, tail_num, flight_date, dest, next_origin,
       CAST((next_dep_time // 100) * 60 + next_dep_time % 100 - (arr_time // 100) * 60 - arr_time % 100 AS INTEGER) AS ground_minutes,
       coalesce(dest = next_origin, false) AS same_airport
FROM l WHERE next_line_no IS NOT NULL
