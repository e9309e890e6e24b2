-- The keyed flights table: the latest record per flight key.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY carrier, year, month, day, flight_num, origin, dest
    ORDER BY received_at DESC, line_no DESC) AS rn
  FROM flights)
SELECT carrier, year, month, day, flight_num, origin, dest, line_no, flight_date, arr_delay,
       cancelled, diverted
FROM r WHERE rn = 1
