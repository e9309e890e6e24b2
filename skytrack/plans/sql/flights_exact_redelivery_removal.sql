-- The first delivery of every distinct flight record.
WITH r AS (
  SELECT line_no, source_file, row_number() OVER (
    PARTITION BY year, quarter, month, day, day_of_week, flight_date, carrier, airline_id, tail_num, flight_num, origin, origin_city, origin_state, dest, dest_city, dest_state, crs_dep_time, dep_time, dep_delay, crs_arr_time, arr_time, arr_delay, cancelled, cancellation_code, diverted, distance
    ORDER BY received_at, line_no) AS rn
  FROM flights)
SELECT line_no, source_file FROM r WHERE rn = 1
