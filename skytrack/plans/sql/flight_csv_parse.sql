-- Typed rows of the raw flight lines, header and empty lines left out.
WITH f AS (
  SELECT line_no, source_file, received_at, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[length(x)] = '"'
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM flight_lines),
v AS (
  SELECT line_no, source_file, received_at, line, fields,
         list_transform(fields, lambda x: nullif(x, '')) AS t
  FROM f),
parsed AS (
  SELECT line_no, source_file, received_at, line, fields,
         CAST(trunc(CASE WHEN regexp_full_match(trim(t[1]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[1]) AS DOUBLE) END) AS INTEGER) AS year,
         CAST(trunc(CASE WHEN regexp_full_match(trim(t[3]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[3]) AS DOUBLE) END) AS INTEGER) AS month,
         CAST(trunc(CASE WHEN regexp_full_match(trim(t[4]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[4]) AS DOUBLE) END) AS INTEGER) AS day,
         CASE WHEN regexp_full_match(t[6], '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t[6], '%Y-%m-%d') AS DATE) END AS flight_date,
         t[7] AS carrier, t[11] AS flight_num, t[12] AS origin, t[18] AS dest,
         CAST(trunc(CASE WHEN regexp_full_match(trim(t[25]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[25]) AS DOUBLE) END) AS INTEGER) AS dep_time,
         CAST(trunc(CASE WHEN regexp_full_match(trim(t[36]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[36]) AS DOUBLE) END) AS INTEGER) AS arr_time,
         CASE WHEN regexp_full_match(trim(t[38]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[38]) AS DOUBLE) END AS arr_delay,
         CASE WHEN regexp_full_match(trim(t[42]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[42]) AS DOUBLE) END AS cancelled,
         CASE WHEN regexp_full_match(trim(t[44]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(t[44]) AS DOUBLE) END AS diverted
  FROM v)
SELECT line_no, source_file, year, month, day, flight_date, carrier, flight_num, origin, dest,
       dep_time, arr_time, arr_delay, cancelled, diverted
FROM parsed WHERE coalesce(fields[1] <> 'Year', true) AND line <> ''
