-- Each carrier's share of departures at every origin, ranked within the origin.
WITH a AS (
  SELECT origin, carrier, count(*) AS n_departures FROM flights
  WHERE carrier IS NOT NULL GROUP BY origin, carrier)
SELECT origin, carrier, n_departures,
       n_departures / sum(n_departures) OVER (PARTITION BY origin) AS share,
       CAST(row_number() OVER (PARTITION BY origin ORDER BY n_departures DESC, carrier) AS INTEGER) AS rank
FROM a
