-- Carriers ranked within each month by mean arrival delay; equal means share a rank.
WITH m AS (
  SELECT year, month, carrier, avg(arr_delay) AS avg_arr_delay FROM flights
  WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AND cancelled <> 1
  GROUP BY year, month, carrier)
SELECT year, month, carrier, avg_arr_delay,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY avg_arr_delay) AS INTEGER) AS rank
FROM m
