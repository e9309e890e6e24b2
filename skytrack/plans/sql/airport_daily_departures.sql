-- Daily departures, cancellations and mean departure delay per origin airport.
SELECT origin, flight_date, count(*) AS n_departures,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, avg(dep_delay) AS avg_dep_delay
FROM flights WHERE flight_date IS NOT NULL GROUP BY origin, flight_date
