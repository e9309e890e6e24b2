-- Each carrier's usable 2008 rows in numeric month order with their positions.
SELECT carrier, row_number() OVER (PARTITION BY carrier ORDER BY month) AS position, month
FROM flights
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL
  AND year = 2008 AND cancelled <> 1
