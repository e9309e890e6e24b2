-- Legs, miles and diversions per aircraft per day.
SELECT tail_num, flight_date, count(*) AS n_legs, sum(distance) AS miles,
       count(*) FILTER (WHERE diverted = 1) AS n_diverted
FROM flights
WHERE tail_num IS NOT NULL AND flight_date IS NOT NULL AND cancelled = 0
GROUP BY tail_num, flight_date
