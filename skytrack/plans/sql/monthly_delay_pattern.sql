-- Per carrier and month of 2008: kept flights and mean arrival delay rounded up; empty months 0.
WITH kept AS (
  SELECT carrier, month, arr_delay FROM flights
  WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL
    AND year = 2008 AND cancelled <> 1),
carriers AS (SELECT DISTINCT carrier FROM kept),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
agg AS (SELECT carrier, month, count(*) AS n, sum(arr_delay) AS total FROM kept GROUP BY carrier, month)
SELECT c.carrier, m.month, coalesce(a.n, 0) AS n_flights,
       CAST(coalesce(ceil(a.total / a.n), 0) AS INTEGER) AS avg_delay
FROM carriers c CROSS JOIN months m LEFT JOIN agg a ON a.carrier = c.carrier AND a.month = m.month
