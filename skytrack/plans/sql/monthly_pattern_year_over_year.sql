-- Mean monthly arrival delay per carrier in 2007 and 2008, and the change.
WITH kept AS (
  SELECT * FROM flights
  WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AND cancelled <> 1
    AND year IN (2007, 2008) AND month BETWEEN 1 AND 12),
a AS (
  SELECT carrier, month,
         avg(arr_delay) FILTER (WHERE year = 2007) AS avg_2007,
         avg(arr_delay) FILTER (WHERE year = 2008) AS avg_2008
  FROM kept GROUP BY carrier, month)
SELECT carrier, month, avg_2007, avg_2008, avg_2008 - avg_2007 AS change FROM a
