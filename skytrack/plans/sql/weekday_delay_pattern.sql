-- Mean arrival delay of completed flights per carrier and day of week.
SELECT carrier, day_of_week, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL AND carrier IS NOT NULL
GROUP BY carrier, day_of_week
