-- Report lines per carrier from the keyed lines: 2008 monthly mean delay, missing delays as 0.
WITH f AS (
  SELECT line_no, received_at,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[length(x)] = '"'
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM flight_lines),
keyed AS (
  SELECT fields FROM f
  QUALIFY row_number() OVER (
    PARTITION BY concat_ws(';', coalesce(fields[7], ''), coalesce(fields[1], ''), coalesce(fields[3], ''),
                           coalesce(fields[4], ''), coalesce(fields[11], ''), coalesce(fields[12], ''),
                           coalesce(fields[18], ''))
    ORDER BY received_at DESC, line_no DESC) = 1),
num AS (
  SELECT CAST(trunc(CASE WHEN regexp_full_match(trim(fields[1]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(fields[1]) AS DOUBLE) END) AS INTEGER) AS year,
         CAST(trunc(CASE WHEN regexp_full_match(trim(fields[3]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(fields[3]) AS DOUBLE) END) AS INTEGER) AS month,
         nullif(fields[7], '') AS carrier,
         CASE WHEN regexp_full_match(trim(fields[38]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(fields[38]) AS DOUBLE) END AS arr_delay,
         CASE WHEN regexp_full_match(trim(fields[42]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(fields[42]) AS DOUBLE) END AS cancelled
  FROM keyed),
kept AS (SELECT carrier, month, coalesce(arr_delay, 0) AS d FROM num
         WHERE year = 2008 AND cancelled = 0 AND month BETWEEN 1 AND 12 AND carrier IS NOT NULL),
carriers AS (SELECT DISTINCT carrier FROM kept),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
agg AS (SELECT carrier, month, count(*) AS n, sum(d) AS total FROM kept GROUP BY 1, 2),
slots AS (
  SELECT c.carrier, m.month, CAST(coalesce(ceil(a.total / a.n), 0) AS INTEGER) AS v
  FROM carriers c CROSS JOIN months m LEFT JOIN agg a ON a.carrier = c.carrier AND a.month = m.month)
SELECT carrier, carrier || ', ' || string_agg('(' || month || ', ' || v || ')', ', ' ORDER BY month) AS line
FROM slots GROUP BY carrier
