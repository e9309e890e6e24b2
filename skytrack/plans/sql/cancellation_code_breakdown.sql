-- Cancelled flights per carrier and month by cause code, with the share of the month's cancellations.
WITH a AS (
  SELECT carrier, year, month, cancellation_code, count(*) AS n_cancelled FROM flights
  WHERE cancelled = 1 AND carrier IS NOT NULL
  GROUP BY carrier, year, month, cancellation_code)
SELECT carrier, year, month, cancellation_code, n_cancelled,
       n_cancelled / sum(n_cancelled) OVER (PARTITION BY carrier, year, month) AS share
FROM a
