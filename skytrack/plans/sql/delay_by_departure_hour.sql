-- Mean arrival delay of completed flights by scheduled departure hour.
SELECT CAST((crs_dep_time // 100) % 24 AS INTEGER) AS hour, count(*) AS n_flights,
       avg(arr_delay) AS avg_arr_delay
FROM flights WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL
GROUP BY 1
