-- Unrounded arrival delay statistics per carrier, year and month over completed flights.
SELECT carrier, year, month, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       max(arr_delay) AS max_arr_delay, count(*) FILTER (WHERE arr_delay >= 15) AS n_late
FROM flights
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled = 0 AND diverted = 0
GROUP BY carrier, year, month
