WITH records AS (
  SELECT * FROM flights
  QUALIFY row_number() OVER (PARTITION BY carrier, year, month, day, flight_num, origin, dest
                             ORDER BY received_at DESC, line_no DESC) = 1),
legs AS (SELECT * FROM records WHERE cancelled = 0 AND diverted = 0 AND arr_time > dep_time),
gone AS (SELECT * FROM records WHERE cancelled = 1),
ways AS (
  SELECT c.line_no, 1 AS n_legs, f.line_no AS first_line_no, NULL AS second_line_no, f.arr_time
  FROM gone c JOIN legs f ON f.flight_date = c.flight_date AND f.origin = c.origin AND f.dest = c.dest AND f.dep_time >= c.crs_dep_time
  UNION ALL
  SELECT c.line_no, 2, f.line_no, s.line_no, s.arr_time
  FROM gone c JOIN legs f ON f.flight_date = c.flight_date AND f.origin = c.origin AND f.dep_time >= c.crs_dep_time
  JOIN legs s ON s.flight_date = f.flight_date AND s.origin = f.dest AND s.dest = c.dest AND s.dep_time > f.arr_time
  WHERE f.dest <> c.dest AND f.dest <> c.origin),
best AS (
  SELECT * FROM ways
  QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY arr_time, n_legs, first_line_no, second_line_no) = 1)
SELECT c.line_no, c.origin, c.dest, coalesce(b.n_legs, 0) AS n_legs, b.first_line_no, b.second_line_no, b.arr_time
FROM gone c LEFT JOIN best b USING (line_no)
