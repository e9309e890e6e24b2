-- Monthly cancellation and diversion rates per carrier.
WITH a AS (
  SELECT carrier, year, month, count(cancelled) AS n_flights,
         count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
         count(*) FILTER (WHERE diverted = 1) AS n_diverted
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier, year, month)
SELECT carrier, year, month, n_flights, n_cancelled, n_cancelled / n_flights AS cancel_rate,
       n_diverted, n_diverted / n_flights AS divert_rate
FROM a WHERE n_flights > 0
