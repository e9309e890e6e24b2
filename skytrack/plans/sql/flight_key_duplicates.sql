-- Flight keys delivered more than once, with their number of distinct versions.
WITH k AS (
  SELECT carrier, year, month, day, flight_num, origin, dest, count(*) AS n_rows,
         count(DISTINCT row(year, quarter, month, day, day_of_week, flight_date, carrier, airline_id, tail_num, flight_num, origin, origin_city, origin_state, dest, dest_city, dest_state, crs_dep_time, dep_time, dep_delay, crs_arr_time, arr_time, arr_delay, cancelled, cancellation_code, diverted, distance)) AS n_versions,
         arg_min(line_no, (received_at, line_no)) AS first_line_no,
         arg_max(line_no, (received_at, line_no)) AS last_line_no
  FROM flights GROUP BY carrier, year, month, day, flight_num, origin, dest)
SELECT * FROM k WHERE n_rows >= 2
