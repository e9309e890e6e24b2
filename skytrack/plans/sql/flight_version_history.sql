WITH ordered AS (
  SELECT *, row(flight_date, dep_time, arr_time, arr_delay, cancelled, diverted) AS outcome,
         row_number() OVER k AS nth,
         lag(row(flight_date, dep_time, arr_time, arr_delay, cancelled, diverted)) OVER k AS before
  FROM flights
  WINDOW k AS (PARTITION BY carrier, year, month, day, flight_num, origin, dest ORDER BY received_at, line_no))
SELECT carrier, year, month, day, flight_num, origin, dest, CAST(row_number() OVER k AS INTEGER) AS version, line_no, flight_date, dep_time, arr_time,
       arr_delay, cancelled, diverted, received_at AS valid_from, lead(received_at) OVER k AS valid_to
FROM ordered
WHERE nth = 1 OR outcome IS DISTINCT FROM before
WINDOW k AS (PARTITION BY carrier, year, month, day, flight_num, origin, dest ORDER BY received_at, line_no)
