-- Share of completed flights per carrier and year arriving less than 15 minutes late.
SELECT carrier, year, count(*) AS n_flights, count(*) FILTER (WHERE arr_delay < 15) AS n_on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_share
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL AND carrier IS NOT NULL
GROUP BY carrier, year
