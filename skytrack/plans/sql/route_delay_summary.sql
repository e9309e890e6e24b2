-- Flights, cancellations and arrival delay statistics per origin-destination route.
SELECT origin, dest, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       avg(arr_delay) FILTER (WHERE cancelled = 0 AND diverted = 0) AS avg_arr_delay,
       max(arr_delay) FILTER (WHERE cancelled = 0 AND diverted = 0) AS max_arr_delay
FROM flights GROUP BY origin, dest
