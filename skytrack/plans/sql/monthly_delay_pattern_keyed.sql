-- Per carrier and month of 2008 after keeping the latest record per flight key; missing delay as 0.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY carrier, year, month, day, flight_num, origin, dest
    ORDER BY received_at DESC, line_no DESC) AS rn
  FROM flights),
kept AS (
  SELECT carrier, month, coalesce(arr_delay, 0) AS d FROM ranked
  WHERE rn = 1 AND year = 2008 AND cancelled = 0 AND carrier IS NOT NULL),
carriers AS (SELECT DISTINCT carrier FROM kept),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
agg AS (SELECT carrier, month, count(*) AS n, sum(d) AS total FROM kept GROUP BY carrier, month)
SELECT c.carrier, m.month, coalesce(a.n, 0) AS n_flights,
       CAST(coalesce(ceil(a.total / a.n), 0) AS INTEGER) AS avg_delay
FROM carriers c CROSS JOIN months m LEFT JOIN agg a ON a.carrier = c.carrier AND a.month = m.month
