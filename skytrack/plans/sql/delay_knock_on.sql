WITH records AS (
  SELECT * FROM flights
  QUALIFY row_number() OVER (PARTITION BY carrier, year, month, day, flight_num, origin, dest
                             ORDER BY received_at DESC, line_no DESC) = 1),
legs AS (
  SELECT *, lag(dest) OVER day = origin AND lag(arr_delay) OVER day > 0 AND dep_delay > 0 AS held_up,
         least(lag(arr_delay) OVER day, dep_delay) AS minutes
  FROM records WHERE cancelled = 0 AND tail_num IS NOT NULL AND flight_date IS NOT NULL
  WINDOW day AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time, line_no)),
runs AS (
  SELECT *, count(*) FILTER (held_up IS NOT TRUE) OVER (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time, line_no) AS run
  FROM legs)
SELECT any_value(line_no) FILTER (held_up IS NOT TRUE) AS line_no, tail_num, flight_date,
       any_value(origin) FILTER (held_up IS NOT TRUE) AS origin,
       CAST(count(*) FILTER (held_up) AS INTEGER) AS n_held_up, sum(minutes) FILTER (held_up) AS inherited_minutes
FROM runs
GROUP BY tail_num, flight_date, run
HAVING count(*) FILTER (held_up) > 0
