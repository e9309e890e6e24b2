-- Per delivered file: rows, rows of an earlier month, and the largest lag in months.
WITH r AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, 'ontime_(\d{4})_(\d{2})', 1) AS INTEGER) * 12
         + CAST(regexp_extract(source_file, 'ontime_(\d{4})_(\d{2})', 2) AS INTEGER)
         - (year * 12 + month) AS lag
  FROM flights)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE lag > 0) AS n_late,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_months
FROM r GROUP BY source_file
