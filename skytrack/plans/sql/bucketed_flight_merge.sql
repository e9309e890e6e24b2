SELECT concat_ws(';', coalesce(carrier, ''), year, month, day, coalesce(flight_num, ''), coalesce(origin, ''), coalesce(dest, '')) AS row_key,
       line_no, received_at, flight_date, arr_delay, cancelled, diverted
FROM flights
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY received_at DESC, line_no DESC) = 1
